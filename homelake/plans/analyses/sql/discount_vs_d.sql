-- uses: clean_sales, clean_certs
WITH means AS (
    SELECT energy_class, count(*) AS n_pairs, round_even(avg(price_m2) * 100, 0) / 100 AS mean_price_m2
    FROM clean_sales JOIN clean_certs USING (commune)
    WHERE energy_class IN ('D', 'F', 'G') GROUP BY ALL
)
SELECT means.*,
       round_even((d.mean_price_m2 - means.mean_price_m2) / nullif(d.mean_price_m2, 0) * 100 * 100, 0) / 100
           AS discount_pct
FROM means LEFT JOIN means d ON d.energy_class = 'D' AND means.energy_class <> 'D'
