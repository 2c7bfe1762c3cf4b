-- uses: gold_market_indicators
SELECT if(grouping(gold.dept) = 1, 'all', 'dept') AS level, coalesce(gold.dept, 'all') AS dept,
       coalesce(sum(n_sales), 0)::BIGINT AS n_sales, coalesce(sum(n_certs), 0)::BIGINT AS n_certs,
       avg(median_price_m2) AS mean_price, count(DISTINCT gold.dept) AS n_depts
FROM gold_market_indicators gold
GROUP BY ROLLUP (gold.dept)
