-- Every row of the certificate register with its text cleaned and its date typed.
SELECT *, tv016_departement_code AS dept,
       CASE WHEN regexp_extract(date_etablissement_dpe, '^(\d{4})-\d\d-\d\d$', 1) BETWEEN '1678' AND '2261'
            THEN try_cast(date_etablissement_dpe AS DATE) END AS issued_on
FROM (SELECT record_id, surface_thermique_lot, updated_at,
             nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (record_id, surface_thermique_lot,
                                                           annee_construction, updated_at)),
                                        e' \t\r\n'), '^(\d*)\.0$', '\1'), '')
      FROM cert_records)
