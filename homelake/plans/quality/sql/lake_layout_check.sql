SELECT expected_prefix, count(object_path) AS n_objects, if(n_objects > 0, 'present', 'missing') AS status
FROM unnest(['bronze/dpe/', 'bronze/dpe/34/', 'bronze/dpe/59/', 'bronze/dpe/92/',
             'bronze/dvf/', 'bronze/dvf/2020/', 'bronze/dvf/2021/',
             'silver/dpe/', 'silver/dpe/tv016_departement_code=34/', 'silver/dpe/tv016_departement_code=59/',
             'silver/dpe/tv016_departement_code=92/',
             'silver/dvf/', 'silver/dvf/code_departement=34/', 'silver/dvf/code_departement=59/',
             'silver/dvf/code_departement=92/',
             'gold/market_indicators/']) expected(expected_prefix)
LEFT JOIN lake_objects ON starts_with(object_path, expected_prefix)
GROUP BY expected_prefix
