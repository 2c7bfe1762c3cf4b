-- uses: page_objects
WITH fields AS (
    SELECT page_key, entry.key AS field,
           arg_max(entry.type = 'NULL' OR (entry.type = 'VARCHAR' AND (entry.value ->> '$') IN ('', 'NA')), entry.id)
               AS is_null_like
    FROM page_objects, json_each(record) entry
    GROUP BY page_key, record_no, field
)
SELECT field,
       field IN ('numero_dpe', 'date_etablissement_dpe', 'code_insee_commune_actualise', 'classe_consommation_energie',
                 'classe_estimation_ges', 'tr002_type_batiment_description', 'tv016_departement_code') AS is_known,
       count(DISTINCT page_key) AS n_pages, count(*) AS n_records, count(*) FILTER (is_null_like) AS n_null_like,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       first(page_key ORDER BY landed_at, page_key) AS first_page
FROM fields JOIN cert_pages USING (page_key)
GROUP BY field
