-- uses: clean_sales
SELECT load_day, count(*) AS n_rows, count(*) - count(sale_date) AS n_rejected,
       count(*) FILTER (load_day - sale_date > 90) AS n_late, max(load_day - sale_date)::INT AS max_delay_days,
       min(quarter) AS oldest_quarter
FROM (SELECT row_id, make_timestamp(epoch_us(loaded_at))::DATE AS load_day FROM deed_records)
LEFT JOIN clean_sales USING (row_id)
GROUP BY load_day
