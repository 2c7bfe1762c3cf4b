-- The cleaned sales of the study departments, from every file.
-- uses: read_sales_files
WITH nulled AS (
    SELECT file_id, line_no,
           nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (file_id, line_no, shape)), e' \t\r\n'),
                                 '^(NA|N/A|NaN|None|null|NULL)$', ''), '')
    FROM read_sales_files
    WHERE shape <> 'long' AND code_departement IN ('34', '59', '92')
)
SELECT file_id, line_no,
       CASE WHEN regexp_extract(date_mutation, '^\d\d?/\d\d?/(\d{4})$', 1) BETWEEN '1678' AND '2261'
            THEN try_strptime(date_mutation, '%d/%m/%Y')::DATE END AS sale_date,
       try_cast(replace(regexp_extract(valeur_fonciere, '^-?\d+([.,]\d+)?$'), ',', '.') AS DOUBLE) AS sale_value,
       try_cast(replace(regexp_extract(surface_reelle_bati, '^-?\d+([.,]\d+)?$'), ',', '.') AS DOUBLE) AS floor_area,
       sale_value / floor_area AS price_m2,
       code_departement || lpad(code_commune, greatest(3, length(code_commune))::INT, '0') AS commune,
       type_local AS property_type, code_departement AS dept,
       year(sale_date)::INT AS year, year(sale_date) || 'Q' || quarter(sale_date) AS quarter
FROM nulled
WHERE sale_value IS NOT NULL AND floor_area > 0 AND sale_date IS NOT NULL
