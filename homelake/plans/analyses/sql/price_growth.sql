-- uses: gold_market_indicators
SELECT *, round_even((median_price_m2 - previous_price) / nullif(previous_price, 0) * 100 * 100, 0) / 100 AS growth_pct
FROM (SELECT dept, quarter, median_price_m2,
       lag(median_price_m2) OVER (PARTITION BY dept ORDER BY quarter) AS previous_price
      FROM gold_market_indicators)
