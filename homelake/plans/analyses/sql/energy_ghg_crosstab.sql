-- uses: clean_certs
SELECT dept, energy_class, count(*) AS n_certs,
       count(*) FILTER (ghg_class = 'A') AS ghg_a, count(*) FILTER (ghg_class = 'B') AS ghg_b,
       count(*) FILTER (ghg_class = 'C') AS ghg_c, count(*) FILTER (ghg_class = 'D') AS ghg_d,
       count(*) FILTER (ghg_class = 'E') AS ghg_e, count(*) FILTER (ghg_class = 'F') AS ghg_f,
       count(*) FILTER (ghg_class = 'G') AS ghg_g,
       count(*) FILTER (coalesce(ghg_class, '') NOT SIMILAR TO '[A-G]') AS ghg_other,
       round_even(count(*) FILTER (ghg_class = energy_class) / count(*) * 100 * 10, 0) / 10 AS same_class_pct
FROM clean_certs
WHERE energy_class SIMILAR TO '[A-G]'
GROUP BY dept, energy_class
