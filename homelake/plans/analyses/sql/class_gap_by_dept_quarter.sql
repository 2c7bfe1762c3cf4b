-- uses: clean_sales, clean_certs
SELECT *, mean_price_m2 / nullif(max(mean_price_m2) FILTER (energy_class = 'D') OVER (PARTITION BY dept, quarter), 0)
       AS ratio_to_d
FROM (SELECT sale.dept, quarter, energy_class, count(*) AS n_pairs, avg(price_m2) AS mean_price_m2
      FROM clean_sales sale JOIN clean_certs USING (commune, quarter)
      WHERE energy_class SIMILAR TO '[A-G]' GROUP BY ALL)
