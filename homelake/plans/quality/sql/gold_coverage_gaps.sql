-- uses: gold_market_indicators
SELECT dept, len(found) AS n_quarters, len(expected) AS n_expected,
       [quarter FOR quarter IN expected IF NOT list_contains(found, quarter)] AS missing_quarters
FROM (SELECT dept, list(quarter) AS found,
             (SELECT list(DISTINCT quarter ORDER BY quarter) FROM gold_market_indicators) AS expected
      FROM gold_market_indicators GROUP BY dept)
