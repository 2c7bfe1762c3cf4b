-- uses: gold_market_indicators
SELECT *, CASE WHEN mean_price <> 0 THEN round_even((100 - least(100, std_price / mean_price * 100)) * 100, 0) / 100
       END AS stability
FROM (SELECT dept, count(*) AS n_quarters, sum(n_sales)::BIGINT AS n_sales,
             coalesce(round_even(nullif(corr(median_price_m2, place), 'nan') * 1000, 0) / 1000, 0) AS price_trend,
             coalesce(round_even(nullif(corr(n_certs, place), 'nan') * 1000, 0) / 1000, 0) AS cert_trend,
             round_even(avg(median_price_m2) * 100, 0) / 100 AS mean_price,
             round_even(stddev_samp(median_price_m2) * 100, 0) / 100 AS std_price
      FROM (SELECT *, row_number() OVER (PARTITION BY dept ORDER BY quarter) - 1 AS place FROM gold_market_indicators)
      GROUP BY dept HAVING count(*) > 1)
