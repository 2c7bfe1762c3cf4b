-- uses: gold_market_indicators
SELECT *, bool_and(status = 'ok') OVER () AS scope_ok
FROM (SELECT dept, CASE WHEN count(quarter) = 0 THEN 'missing' WHEN dept IN ('34', '59', '92') THEN 'ok'
                        ELSE 'unexpected' END AS status,
             count(quarter) AS n_rows
      FROM (SELECT dept, quarter FROM gold_market_indicators UNION ALL SELECT unnest(['34', '59', '92']), NULL)
      GROUP BY dept)
