-- uses: clean_sales, class_counts
SELECT *
FROM (SELECT dept, quarter[:4] AS year, quarter, count(*) AS n_sales,
             round_even(median(price_m2), 0) AS median_price_m2, round_even(avg(price_m2), 0) AS mean_price_m2
      FROM clean_sales GROUP BY dept, quarter)
LEFT JOIN class_counts USING (dept, quarter)
