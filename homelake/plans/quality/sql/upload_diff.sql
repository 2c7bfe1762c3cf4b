-- uses: sales_uploads, read_sales_files
WITH ends AS (
    SELECT upload_year, first(file_id ORDER BY landing_key, file_id) AS oldest,
           last(file_id ORDER BY landing_key, file_id) AS newest
    FROM sales_uploads GROUP BY upload_year
)
SELECT upload_year, date_mutation, valeur_fonciere, code_departement, code_commune, type_local, surface_reelle_bati,
       count(*) FILTER (file_id = oldest) AS n_old, count(*) FILTER (file_id = newest) AS n_new
FROM read_sales_files JOIN ends ON file_id IN (oldest, newest)
WHERE shape <> 'long'
GROUP BY ALL
HAVING n_old <> n_new
