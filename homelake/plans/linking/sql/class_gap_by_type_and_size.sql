-- uses: sale_cert_match
SELECT *, median_price_m2 / nullif(max(median_price_m2) FILTER (energy_class = 'D') OVER kind, 0) AS ratio_to_d
FROM (SELECT property_type, CASE WHEN floor_area < 40 THEN 'small' WHEN floor_area < 90 THEN 'medium'
       ELSE 'large' END AS size_band,
             energy_class, count(*) AS n_sales, median(price_m2) AS median_price_m2
      FROM sale_cert_match WHERE record_id IS NOT NULL GROUP BY ALL)
WINDOW kind AS (PARTITION BY property_type, size_band)
