-- uses: gold_market_indicators
SELECT dept, quarter, unnest(['A', 'B']) AS energy_class, median_price_m2 AS reference_price,
       median_price_m2 * unnest([1.15, 1.10]::DOUBLE[]) AS price_with_premium,
       CASE WHEN median_price_m2 <> 0 THEN unnest([15, 10]::DOUBLE[]) END AS premium_pct,
       unnest([class_a, class_b]) AS n_homes
FROM gold_market_indicators
WHERE class_a > 0 AND class_b > 0 AND class_d > 0
