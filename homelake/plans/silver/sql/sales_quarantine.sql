-- uses: parsed_sales
SELECT row_id,
       CASE WHEN parsed.valeur_fonciere IS NULL THEN 'missing_value'
            WHEN parsed.surface_reelle_bati IS NULL THEN 'missing_area'
            WHEN sale_value IS NULL OR floor_area IS NULL THEN 'bad_number'
            WHEN floor_area <= 0 THEN 'area_not_positive'
            WHEN sale_date IS NULL THEN 'bad_date'
            ELSE 'missing_dept' END AS reason,
       raw.valeur_fonciere, raw.surface_reelle_bati, raw.date_mutation, raw.code_departement
FROM parsed_sales parsed JOIN deed_records raw USING (row_id)
WHERE NOT passes
