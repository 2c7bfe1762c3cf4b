-- uses: clean_sales, clean_certs
WITH prices AS (
    SELECT dept, coalesce(quarter, year::VARCHAR, 'all') AS period, count(*) AS n_sales,
           round_even(median(price_m2), 0) AS median_price_m2, round_even(avg(price_m2), 0) AS mean_price_m2
    FROM clean_sales GROUP BY ROLLUP (dept), ROLLUP (year, quarter) HAVING count(*) > 0
), ratings AS (
    SELECT dept, coalesce(quarter, year::VARCHAR, 'all') AS period, count(*) AS n_certs,
           count(*) FILTER (energy_class IN ('F', 'G')) AS n_leaky
    FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]' GROUP BY ROLLUP (dept), ROLLUP (year, quarter)
)
SELECT if(prices.dept IS NULL, 'national', 'dept') AS area_level, coalesce(prices.dept, 'all') AS dept, prices.period,
       n_sales, median_price_m2, mean_price_m2, coalesce(ratings.n_certs, 0) AS n_certs,
       round_even(n_leaky / nullif(ratings.n_certs, 0) * 100 * 100, 0) / 100 AS leaky_pct
FROM prices LEFT JOIN ratings ON prices.dept IS NOT DISTINCT FROM ratings.dept AND prices.period = ratings.period
