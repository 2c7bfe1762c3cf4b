-- uses: parsed_certs
SELECT record_id, numero_dpe AS cert_id, issued_on, code_insee_commune_actualise AS commune,
       classe_consommation_energie AS energy_class, classe_estimation_ges AS ghg_class,
       tr002_type_batiment_description AS building_type, dept,
       year(issued_on)::INT AS year, year(issued_on) || 'Q' || quarter(issued_on) AS quarter,
       CASE WHEN isfinite(surface_thermique_lot) THEN surface_thermique_lot END AS heated_area, updated_at
FROM parsed_certs
WHERE dept IS NOT NULL AND issued_on IS NOT NULL
