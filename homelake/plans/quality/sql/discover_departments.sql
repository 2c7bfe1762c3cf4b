SELECT regexp_extract(object_path, '/tv016_departement_code=([^/=]*)', 1) AS dept, count(*) AS n_files,
       min(object_path) AS sample_path
FROM lake_objects
WHERE object_path LIKE 'silver/dpe/%' AND object_path LIKE '%.parquet'
       AND contains(object_path, '/tv016_departement_code=')
GROUP BY ALL
