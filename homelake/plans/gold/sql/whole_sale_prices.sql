-- uses: multi_lot_sales, gold_market_indicators
SELECT whole.*, lots.n_sales AS n_sales_by_lot, lots.median_price_m2 AS median_price_m2_by_lot,
       round_even((lots.median_price_m2 - whole.median_price_m2) / nullif(whole.median_price_m2, 0) * 100 * 100, 0)
           / 100 AS overstated_pct
FROM (SELECT dept, quarter, count(*) AS n_sales, round_even(median(price_m2), 0) AS median_price_m2
      FROM multi_lot_sales GROUP BY ALL) whole
JOIN gold_market_indicators lots USING (dept, quarter)
