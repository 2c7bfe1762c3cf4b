-- uses: gold_market_indicators
SELECT year, quarter, round_even(avg(median_price_m2) * 100, 0) / 100 AS mean_price,
       round_even(stddev_samp(median_price_m2) * 100, 0) / 100 AS std_price,
       count(*) AS n_depts, coalesce(sum(n_certs), 0)::BIGINT AS n_certs
FROM gold_market_indicators
GROUP BY ALL
