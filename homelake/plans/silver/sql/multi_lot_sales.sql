-- uses: clean_sales, parsed_sales
SELECT min(row_id) AS sale_id, dept, commune, parcel, sale_date, quarter, sale_value,
       count(*) AS n_lots, sum(floor_area) AS total_area, sale_value / sum(floor_area) AS price_m2
FROM clean_sales JOIN (SELECT row_id, parcelle AS parcel FROM parsed_sales) USING (row_id)
GROUP BY dept, commune, parcel, sale_date, quarter, sale_value, CASE WHEN commune || parcel IS NULL THEN row_id END
