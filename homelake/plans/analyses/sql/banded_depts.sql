-- Each department with its band under all four bandings.
-- uses: dept_profile, gold_market_indicators
SELECT dept, mean_price, std_price, min_price, max_price, n_quarters, price_cert_corr,
       round_even(m * 100, 0) / 100 AS overall_mean, round_even(s * 100, 0) / 100 AS overall_std,
       CASE WHEN n_quarters > 1 THEN n_sales END AS n_sales, CASE WHEN n_quarters > 1 THEN n_certs END AS n_certs,
       if(mean_price > m, 'small_homes', 'large_homes') AS size_band,
       CASE WHEN mean_price > m * 1.1 THEN 'flats' WHEN mean_price < m * 0.9 THEN 'houses'
           ELSE 'mixed' END AS type_band,
       CASE WHEN mean_price > m * 1.2 THEN 'very_urban' WHEN mean_price > m * 1.05 THEN 'urban'
            WHEN mean_price > m * 0.9 THEN 'suburban' ELSE 'rural' END AS density_band,
       CASE WHEN mean_price > m + s THEN 'luxury' WHEN mean_price > m THEN 'upper'
            WHEN mean_price > m - s THEN 'middle' ELSE 'affordable' END AS price_segment
FROM (SELECT *, (SELECT avg(median_price_m2) FROM gold_market_indicators) AS m,
             (SELECT stddev_samp(median_price_m2) FROM gold_market_indicators) AS s
      FROM dept_profile)
JOIN (SELECT dept, count(*) AS n_quarters FROM gold_market_indicators GROUP BY dept) USING (dept)
