-- uses: clean_certs
SELECT column_name, n_rows, n_null, round_even(n_null / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS null_pct,
       min_value, max_value, mean_value
FROM (SELECT unnest(['heated_area', 'cert_id', 'issued_on', 'commune', 'energy_class', 'ghg_class', 'building_type',
                     'dept', 'year', 'quarter']) AS column_name,
             count(*) AS n_rows,
             count(*) - unnest([count(heated_area), count(cert_id), count(issued_on), count(commune),
                                count(energy_class), count(ghg_class), count(building_type), count(dept),
                                count(year), count(quarter)]) AS n_null,
             unnest([min(heated_area)]) AS min_value, unnest([max(heated_area)]) AS max_value,
             unnest([avg(heated_area)]) AS mean_value
      FROM clean_certs)
