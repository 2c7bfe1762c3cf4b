-- uses: clean_certs
SELECT *, round_even(n_certs / n_total * 100 * 100, 0) / 100 AS class_pct
FROM (SELECT level, area AS dept, energy_class, count(*) AS n_certs,
             (sum(count(*)) OVER (PARTITION BY level, area))::BIGINT AS n_total
      FROM (SELECT unnest(['dept', 'all']) AS level, unnest([dept, 'all']) AS area, energy_class FROM clean_certs)
      GROUP BY level, area, energy_class)
WHERE energy_class IS NOT NULL
