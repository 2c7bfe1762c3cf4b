-- uses: sales_fields
SELECT line.file_id, line.line_no,
       CASE sign(len(line.fields) - len(head.fields)) WHEN 0 THEN 'ok' WHEN 1 THEN 'long' ELSE 'short' END AS shape,
       nullif(line.fields[list_position(head.fields, 'Date mutation')], '') AS date_mutation,
       nullif(line.fields[list_position(head.fields, 'Valeur fonciere')], '') AS valeur_fonciere,
       nullif(line.fields[list_position(head.fields, 'Code departement')], '') AS code_departement,
       nullif(line.fields[list_position(head.fields, 'Code commune')], '') AS code_commune,
       nullif(line.fields[list_position(head.fields, 'Type local')], '') AS type_local,
       nullif(line.fields[list_position(head.fields, 'Surface reelle bati')], '') AS surface_reelle_bati
FROM sales_fields line JOIN sales_fields head USING (file_id)
WHERE head.line_no IS NULL AND line.line_no IS NOT NULL AND trim(line.line_text, e' \t\r\n') <> ''
