-- uses: clean_sales, clean_certs
SELECT row_id, count(energy_class) AS n_certs, count(*) FILTER (energy_class IN ('A', 'B')) AS n_efficient,
       count(*) FILTER (energy_class IN ('F', 'G')) AS n_leaky, n_leaky / nullif(n_certs, 0) AS leaky_share
FROM clean_sales sale
LEFT JOIN (SELECT * FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]') cert
       ON sale.commune = cert.commune AND issued_on BETWEEN sale_date - 365 AND sale_date
GROUP BY row_id
