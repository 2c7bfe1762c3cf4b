-- uses: page_objects
WITH spellings AS (
    SELECT page_key,
           CASE WHEN bool_or(json_exists(record, 'classe_consommation_energie')) THEN 'classe_consommation_energie'
                WHEN bool_or(json_exists(record, 'classe_consommation_enerrgie')) THEN 'classe_consommation_enerrgie'
                WHEN bool_or(json_exists(record, 'classe_consommation_ennergie')) THEN 'classe_consommation_ennergie'
                END AS class_field
    FROM page_objects GROUP BY page_key
)
SELECT class_field, if(letter SIMILAR TO '[A-G]', letter, 'other') AS energy_class,
       count(*) AS n_records, count(DISTINCT page_key) AS n_pages
FROM (SELECT *, trim(json_extract_string(record, class_field), e' \t\r\n') AS letter
      FROM page_objects JOIN spellings USING (page_key) WHERE class_field IS NOT NULL)
GROUP BY ALL
