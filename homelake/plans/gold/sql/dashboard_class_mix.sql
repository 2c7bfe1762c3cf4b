-- uses: gold_market_indicators
SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS energy_class,
       unnest([avg(class_a_pct), avg(class_b_pct), avg(class_c_pct), avg(class_d_pct),
               avg(class_e_pct), avg(class_f_pct), avg(class_g_pct)]) AS mean_pct,
       count(n_certs) AS n_cells
FROM gold_market_indicators
