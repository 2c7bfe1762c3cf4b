-- uses: read_cert_pages
SELECT page_key, record_no, numero_dpe AS cert_id,
       CASE WHEN regexp_extract(date_etablissement_dpe, '^(\d{4})-\d\d-\d\d$', 1) BETWEEN '1678' AND '2261'
            THEN try_cast(date_etablissement_dpe AS DATE) END AS issued_on,
       code_insee_commune_actualise AS commune, classe_consommation_energie AS energy_class,
       classe_estimation_ges AS ghg_class, tr002_type_batiment_description AS building_type,
       tv016_departement_code AS dept,
       year(issued_on)::INT AS year, year(issued_on) || 'Q' || quarter(issued_on) AS quarter
FROM (SELECT page_key, record_no,
             nullif(regexp_replace(trim(COLUMNS(* EXCLUDE (page_key, record_no)), e' \t\r\n'), '^(\d*)\.0$', '\1'), '')
      FROM read_cert_pages)
WHERE regexp_matches(page_key, '^dpe/(34|59|92)/') AND dept IN ('34', '59', '92') AND issued_on IS NOT NULL
