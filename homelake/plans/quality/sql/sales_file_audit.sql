-- uses: sales_fields, read_sales_files
WITH shapes AS (
    SELECT file_id, count(*) AS n_read, count(*) FILTER (shape = 'ok') AS n_ok,
           count(*) FILTER (shape = 'short') AS n_short, count(*) FILTER (shape = 'long') AS n_long,
           count(*) FILTER (shape <> 'long'
               AND regexp_full_match(valeur_fonciere, '-?\d+([.,]\d+)?')
               AND regexp_full_match(surface_reelle_bati, '\d+([.,]\d+)?')
               AND regexp_matches(surface_reelle_bati, '[1-9]')
               AND regexp_extract(date_mutation, '^\d\d?/\d\d?/(\d{4})$', 1) BETWEEN '1678' AND '2261'
               AND try_strptime(date_mutation, '%d/%m/%Y') IS NOT NULL
               AND code_departement NOT IN ('', 'NA', 'N/A', 'NaN', 'None', 'null', 'NULL')) AS n_usable
    FROM (SELECT file_id, trim(COLUMNS(* EXCLUDE (file_id, line_no)), e' \t\r\n') FROM read_sales_files)
    GROUP BY file_id
)
SELECT file_id, len(fields)::INT AS n_columns,
       [name FOR name IN ['Code commune', 'Code departement', 'Date mutation', 'Surface reelle bati', 'Type local',
                          'Valeur fonciere'] IF NOT list_contains(fields, name)] AS missing_columns,
       coalesce(COLUMNS('^n_(lines|ok|short|long)$'), 0),
       coalesce(lines.n_lines, 0) - coalesce(n_read, 0) AS n_blank, coalesce(n_usable, 0) AS n_usable
FROM sales_fields
LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM deed_lines GROUP BY file_id) lines USING (file_id)
LEFT JOIN shapes USING (file_id)
WHERE line_no IS NULL
