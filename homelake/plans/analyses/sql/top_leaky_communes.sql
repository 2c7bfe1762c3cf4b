-- uses: clean_sales, clean_certs
SELECT dept, row_number() OVER (PARTITION BY dept ORDER BY leaky_share DESC, n_certs DESC, commune)::INT AS place,
       commune, n_certs, n_leaky, leaky_share, coalesce(sold, 0) AS n_sales, median_price_m2
FROM (SELECT dept, commune, count(*) AS n_certs, count(*) FILTER (energy_class IN ('F', 'G')) AS n_leaky,
             n_leaky / n_certs AS leaky_share
      FROM clean_certs WHERE commune IS NOT NULL AND energy_class SIMILAR TO '[A-G]'
      GROUP BY dept, commune HAVING n_certs >= 10)
LEFT JOIN (SELECT commune, count(*) AS sold, median(price_m2) AS median_price_m2 FROM clean_sales GROUP BY ALL)
       USING (commune)
QUALIFY place <= 10
