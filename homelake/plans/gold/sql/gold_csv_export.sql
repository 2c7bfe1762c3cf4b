-- uses: gold_market_indicators
SELECT dept, quarter, year, n_sales, median_price_m2, mean_price_m2, n_certs FROM gold_market_indicators
