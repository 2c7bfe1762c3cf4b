-- uses: premium_by_period
SELECT dept, energy_class, round_even(avg(premium_pct) * 100, 0) / 100 AS mean_premium_pct,
       sum(n_homes)::BIGINT AS n_homes, count(*) AS n_quarters
FROM premium_by_period
GROUP BY ALL
