-- Every header (with a null line_no) and every line of the sales files, as a list of unquoted fields.
SELECT file_id, line_no, line_text,
       [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN coalesce(regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1), [])] AS fields
FROM (SELECT file_id, line_no, line_text FROM deed_lines UNION ALL SELECT file_id, NULL, header_line FROM deed_files)
