-- uses: sales_uploads
SELECT file_id, line_pos::INT AS line_pos, len(string_split(line_text, '|'))::INT AS n_fields,
       len([piece FOR piece IN string_split(line_text, '|') IF trim(piece, e' \t\r\n') = ''])::INT AS n_blank
FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no NULLS FIRST) AS line_pos
      FROM (SELECT file_id, line_no, line_text FROM deed_lines SEMI JOIN sales_uploads USING (file_id)
            UNION ALL SELECT file_id, NULL, header_line FROM sales_uploads WHERE header_line IS NOT NULL))
WHERE line_pos <= 10 AND trim(line_text, e' \t\r\n') <> ''
