-- uses: study_sales_lines, sales_uploads
SELECT *
FROM study_sales_lines
WHERE file_id IN (SELECT first(file_id ORDER BY landing_key, file_id)
                  FROM sales_uploads WHERE upload_year IN (2020, 2021) GROUP BY upload_year)
