-- uses: clean_sales
WITH limits AS (
    SELECT dept, year, prices[len(prices) // 100 + 1] AS lowest, prices[len(prices) - len(prices) // 100] AS highest
    FROM (SELECT dept, year, list(price_m2 ORDER BY price_m2) AS prices FROM clean_sales GROUP BY ALL)
)
SELECT dept, quarter, count(kept) AS n_kept, count(*) - count(kept) AS n_trimmed,
       median(kept) AS median_price_m2, avg(kept) AS mean_price_m2
FROM (SELECT *, CASE WHEN price_m2 BETWEEN lowest AND highest THEN price_m2 END AS kept
      FROM clean_sales JOIN limits USING (dept, year))
GROUP BY ALL
