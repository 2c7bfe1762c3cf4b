-- uses: gold_market_indicators
SELECT dept, round_even(avg(median_price_m2) * 100, 0) / 100 AS mean_price,
       round_even(stddev_samp(median_price_m2) * 100, 0) / 100 AS std_price,
       min(median_price_m2) AS min_price, max(median_price_m2) AS max_price,
       round_even(std_price / nullif(mean_price, 0) * 100 * 100, 0) / 100 AS cv_pct,
       coalesce(sum(COLUMNS('^(n_sales|n_certs|class_.)$')), 0)::BIGINT,
       round_even(sum(gold.n_sales) / sum(sum(gold.n_sales)) OVER () * 100 * 100, 0) / 100 AS sales_share_pct,
       CASE WHEN count(*) > 1
            THEN coalesce(round_even(nullif(corr(median_price_m2, gold.n_certs), 'nan') * 1000, 0) / 1000, 0)
            END AS price_cert_corr
FROM gold_market_indicators gold
GROUP BY dept
