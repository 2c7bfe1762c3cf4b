-- Every row of the sales register with its fields trimmed and typed, and whether it passes cleaning.
WITH trimmed AS (
    SELECT row_id, loaded_at,
           trim(COLUMNS(['date_mutation', 'valeur_fonciere', 'code_departement', 'code_commune', 'type_local',
                         'surface_reelle_bati', 'parcelle']), e' \t\r\n')
    FROM deed_records
), nulled AS (
    SELECT row_id, loaded_at,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, loaded_at)), '^(NA|N/A|NaN|None|null|NULL)$', ''), '')
    FROM trimmed
)
SELECT *, code_departement AS dept,
       try_cast(replace(regexp_extract(valeur_fonciere, '^-?\d+([.,]\d+)?$'), ',', '.') AS DOUBLE) AS sale_value,
       try_cast(replace(regexp_extract(surface_reelle_bati, '^-?\d+([.,]\d+)?$'), ',', '.') AS DOUBLE) AS floor_area,
       CASE WHEN regexp_extract(date_mutation, '^\d\d?/\d\d?/(\d{4})$', 1) BETWEEN '1678' AND '2261'
            THEN try_strptime(date_mutation, '%d/%m/%Y')::DATE END AS sale_date,
       coalesce(sale_value IS NOT NULL AND floor_area > 0 AND sale_date IS NOT NULL
           AND dept IS NOT NULL, false) AS passes
FROM nulled
