-- uses: clean_sales
WITH arrivals AS (
    SELECT dept, quarter, price_m2,
           make_timestamp(epoch_us(loaded_at))
               < date_trunc('quarter', sale_date) + INTERVAL 3 MONTHS + INTERVAL 45 DAYS AS in_time
    FROM clean_sales JOIN deed_records USING (row_id)
)
SELECT dept, quarter, count(*) AS n_sales, round_even(median(price_m2), 0) AS median_price_m2,
       count(*) FILTER (in_time) AS n_sales_at_release,
       round_even(median(price_m2) FILTER (in_time), 0) AS median_price_m2_at_release,
       round_even(n_sales_at_release / n_sales * 100 * 100, 0) / 100 AS coverage_pct,
       round_even((median_price_m2 - median_price_m2_at_release) / nullif(median_price_m2_at_release, 0) * 100 * 100, 0)
           / 100 AS revision_pct
FROM arrivals
GROUP BY dept, quarter
