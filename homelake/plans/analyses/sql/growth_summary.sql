-- uses: price_growth
SELECT round_even(avg(growth_pct) * 100, 0) / 100 AS mean_growth_pct,
       round_even(stddev_samp(growth_pct) * 100, 0) / 100 AS std_growth_pct,
       count(*) AS n_cells, min(quarter) AS first_quarter, max(quarter) AS last_quarter
FROM price_growth
