-- uses: gold_market_indicators
SELECT count(*) AS n_cells, coalesce(sum(COLUMNS('^class_([abd])$')), 0)::BIGINT AS "total_\1",
       round_even(avg(median_price_m2) * 100, 0) / 100 AS mean_price_d,
       round_even(avg(median_price_m2) * 1.15 * 100, 0) / 100 AS mean_price_a,
       round_even(avg(median_price_m2) * 1.10 * 100, 0) / 100 AS mean_price_b
FROM gold_market_indicators
WHERE class_a > 0 AND class_b > 0 AND class_d > 0
