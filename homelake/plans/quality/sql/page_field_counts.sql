-- Per page with records and per expected field: the records in all, without the field, and with nothing in it.
-- uses: page_objects
SELECT page_key, field, count(*) AS n_records,
       count(*) FILTER (json_type(record, field) = 'NULL' OR json_extract_string(record, field) IN ('', 'NA'))
           AS n_null_like,
       count(*) FILTER (NOT json_exists(record, field)) AS n_absent
FROM (SELECT *, unnest(['numero_dpe', 'date_etablissement_dpe', 'code_insee_commune_actualise',
                        'classe_consommation_energie', 'classe_estimation_ges', 'tr002_type_batiment_description',
                        'tv016_departement_code']) AS field
      FROM page_objects)
GROUP BY page_key, field
