-- uses: gold_market_indicators
SELECT unnest(['n_sales', 'n_certs', 'median_price_m2', 'mean_price_m2']) AS measure, count(*) AS n_rows,
       count(*) - unnest([count(n_sales), count(n_certs), count(median_price_m2), count(mean_price_m2)]) AS n_null,
       unnest([min(n_sales), min(n_certs), min(median_price_m2), min(mean_price_m2)]) AS min_value,
       unnest([max(n_sales), max(n_certs), max(median_price_m2), max(mean_price_m2)]) AS max_value,
       unnest([avg(n_sales), avg(n_certs), avg(median_price_m2), avg(mean_price_m2)]) AS mean_value,
       unnest([coalesce(sum(n_sales), 0), coalesce(sum(n_certs), 0)])::BIGINT AS total,
       count(DISTINCT dept) AS n_depts, count(DISTINCT quarter) AS n_quarters, count(DISTINCT year) AS n_years
FROM gold_market_indicators
