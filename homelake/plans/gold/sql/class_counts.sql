-- uses: clean_certs
SELECT *, round_even(COLUMNS('^class_(.)$') / n_certs * 100 * 10, 0) / 10 AS "class_\1_pct"
FROM (SELECT dept, quarter, count(*) AS n_certs,
             count(*) FILTER (energy_class = 'A') AS class_a, count(*) FILTER (energy_class = 'B') AS class_b,
             count(*) FILTER (energy_class = 'C') AS class_c, count(*) FILTER (energy_class = 'D') AS class_d,
             count(*) FILTER (energy_class = 'E') AS class_e, count(*) FILTER (energy_class = 'F') AS class_f,
             count(*) FILTER (energy_class = 'G') AS class_g
      FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]' GROUP BY ALL)
