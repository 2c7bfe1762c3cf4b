-- uses: sales_uploads
SELECT file_id, upload_year, landing_key,
       count(line_no) AS n_lines,
       coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS n_bytes
FROM sales_uploads LEFT JOIN deed_lines USING (file_id)
GROUP BY ALL
