-- uses: readable_pages, page_field_counts
SELECT page_key,
       CASE WHEN records IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'empty'
           WHEN found IS NULL THEN 'no_fields'
            WHEN len(found) < 7 THEN 'partial' ELSE 'complete' END AS status,
       coalesce(len(records), 0) AS n_records,
       [name FOR name IN ['classe_consommation_energie', 'classe_estimation_ges', 'code_insee_commune_actualise',
                          'date_etablissement_dpe', 'numero_dpe', 'tr002_type_batiment_description',
                          'tv016_departement_code'] IF NOT list_contains(coalesce(found, []), name)] AS missing_fields,
       nullif(first(page_key) OVER (PARTITION BY page_body ORDER BY landed_at, page_key), page_key) AS copy_of
FROM cert_pages
LEFT JOIN readable_pages USING (page_key)
LEFT JOIN (SELECT page_key, list(field) AS found FROM page_field_counts WHERE n_absent < n_records GROUP BY ALL)
       USING (page_key)
