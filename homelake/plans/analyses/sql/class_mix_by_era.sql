-- uses: clean_certs
SELECT *, round_even(COLUMNS('^class_(.)$') / n_certs * 100 * 10, 0) / 10 AS "class_\1_pct"
FROM (SELECT dept,
             CASE WHEN built IS NULL OR built < 1000 OR built > year THEN 'unknown'
                  WHEN built <= 1948 THEN 'before_1949' WHEN built <= 1974 THEN '1949_1974'
                  WHEN built <= 1988 THEN '1975_1988' WHEN built <= 2000 THEN '1989_2000'
                  WHEN built <= 2012 THEN '2001_2012' ELSE 'from_2013' END AS era,
             count(*) AS n_certs,
             count(*) FILTER (energy_class = 'A') AS class_a, count(*) FILTER (energy_class = 'B') AS class_b,
             count(*) FILTER (energy_class = 'C') AS class_c, count(*) FILTER (energy_class = 'D') AS class_d,
             count(*) FILTER (energy_class = 'E') AS class_e, count(*) FILTER (energy_class = 'F') AS class_f,
             count(*) FILTER (energy_class = 'G') AS class_g
      FROM clean_certs JOIN (SELECT DISTINCT record_id, annee_construction AS built FROM cert_records) USING (record_id)
      WHERE energy_class SIMILAR TO '[A-G]' GROUP BY ALL)
