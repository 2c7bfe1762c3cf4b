-- uses: page_objects
SELECT page_key, record_no,
       record ->> 'numero_dpe' AS numero_dpe,
       record ->> 'date_etablissement_dpe' AS date_etablissement_dpe,
       record ->> 'code_insee_commune_actualise' AS code_insee_commune_actualise,
       record ->> 'classe_consommation_energie' AS classe_consommation_energie,
       record ->> 'classe_estimation_ges' AS classe_estimation_ges,
       record ->> 'tr002_type_batiment_description' AS tr002_type_batiment_description,
       record ->> 'tv016_departement_code' AS tv016_departement_code
FROM page_objects
