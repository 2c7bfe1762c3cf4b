-- uses: gold_market_indicators
SELECT year, quarter, count(*) AS n_depts, round_even(avg(median_price_m2) * 100, 0) / 100 AS mean_price,
       coalesce(round_even(nullif(corr(median_price_m2, n_certs), 'nan') * 1000, 0) / 1000, 0) AS price_cert_corr,
       coalesce(round_even(sum(class_a + class_b) / sum(n_certs) * 100 * 100, 0) / 100, 0) AS efficient_pct,
       coalesce(round_even(sum(class_f + class_g) / sum(n_certs) * 100 * 100, 0) / 100, 0) AS leaky_pct
FROM gold_market_indicators
GROUP BY ALL
