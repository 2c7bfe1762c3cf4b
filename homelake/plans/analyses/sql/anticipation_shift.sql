-- uses: anticipation_by_period
SELECT min(quarter) AS first_quarter, max(quarter) AS last_quarter,
       round_even((arg_max(price_cert_corr, quarter) - arg_min(price_cert_corr, quarter)) * 1000, 0) / 1000
           AS corr_change,
       round_even((arg_max(efficient_pct, quarter) - arg_min(efficient_pct, quarter)) * 100, 0) / 100
           AS efficient_change,
       round_even((arg_max(leaky_pct, quarter) - arg_min(leaky_pct, quarter)) * 100, 0) / 100 AS leaky_change,
       round_even((arg_max(mean_price, quarter) - arg_min(mean_price, quarter)) * 100, 0) / 100 AS price_change
FROM anticipation_by_period
HAVING count(*) > 1
