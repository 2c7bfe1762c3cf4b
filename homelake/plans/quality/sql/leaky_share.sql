-- uses: clean_certs
SELECT if(grouping(prefix) = 1, 'all', 'dept') AS level, coalesce(prefix, 'all') AS dept_prefix, count(*) AS n_certs,
       count(*) FILTER (energy_class IN ('F', 'G')) AS n_leaky,
       round_even(n_leaky / nullif(n_certs, 0) * 100 * 100, 0) / 100 AS leaky_pct
FROM (SELECT commune[:2] AS prefix, energy_class FROM clean_certs WHERE commune IS NOT NULL)
GROUP BY ROLLUP (prefix)
