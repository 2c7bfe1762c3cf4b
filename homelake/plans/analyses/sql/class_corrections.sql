-- uses: clean_certs
SELECT first_class, latest_class, count(*) AS n_certs, ascii(first_class) - ascii(latest_class) AS letters_gained,
       CASE WHEN first_class >= 'F' AND latest_class < 'F' THEN 'out'
            WHEN first_class < 'F' AND latest_class >= 'F' THEN 'in' ELSE 'none' END AS leaky_move
FROM (SELECT first(energy_class ORDER BY updated_at, record_id) AS first_class,
             last(energy_class ORDER BY updated_at, record_id) AS latest_class
      FROM clean_certs WHERE cert_id IS NOT NULL AND energy_class SIMILAR TO '[A-G]'
      GROUP BY cert_id HAVING count(DISTINCT record_id) > 1)
GROUP BY first_class, latest_class
