-- uses: study_sales_lines, sales_uploads
WITH ends AS (
    SELECT first(file_id ORDER BY landing_key, file_id) AS oldest, last(file_id ORDER BY landing_key, file_id) AS newest
    FROM sales_uploads WHERE upload_year IN (2020, 2021) GROUP BY upload_year
)
SELECT dept, quarter,
       count(*) FILTER (file_id = oldest) AS n_before,
       count(*) FILTER (file_id = newest) AS n_after,
       coalesce(sum(sale_value) FILTER (file_id = oldest), 0) AS value_before,
       coalesce(sum(sale_value) FILTER (file_id = newest), 0) AS value_after
FROM study_sales_lines JOIN ends ON file_id IN (oldest, newest)
GROUP BY ALL
