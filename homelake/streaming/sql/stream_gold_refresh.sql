-- uses: gold_market_indicators
SELECT * FROM gold_market_indicators
