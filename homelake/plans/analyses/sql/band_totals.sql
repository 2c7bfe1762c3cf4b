-- Every band of the four bandings with all the measures that any of their reports shows.
-- uses: banded_depts, gold_market_indicators
WITH bands AS (
    SELECT banding, unnest(names) AS band
    FROM (VALUES ('size', ['small_homes', 'large_homes']), ('type', ['flats', 'houses', 'mixed']),
                 ('density', ['very_urban', 'urban', 'suburban', 'rural']),
                 ('segment', ['luxury', 'upper', 'middle', 'affordable'])) bandings(banding, names)
), sums AS (
    SELECT banding, band, list_sort(list_distinct(list(dept))) AS depts,
           coalesce(sum(COLUMNS('^class_.$')), 0)::BIGINT, coalesce(sum(n_certs), 0)::BIGINT AS n_homes,
           sum(n_sales)::BIGINT AS n_sales, avg(median_price_m2) AS m, stddev_samp(median_price_m2) AS s,
           CASE WHEN count(dept) > 1 THEN coalesce(nullif(corr(median_price_m2, n_certs), 'nan'), 0) END AS r
    FROM bands
    LEFT JOIN (SELECT dept, unnest([size_band, type_band, density_band, price_segment]) AS band FROM banded_depts)
        USING (band)
    LEFT JOIN gold_market_indicators USING (dept)
    GROUP BY banding, band
)
SELECT banding, band, depts, COLUMNS('^class_.$'), n_homes,
       round_even(efficient / nullif(n_homes, 0) * 100 * 100, 0) / 100 AS efficient_pct,
       round_even(leaky / nullif(n_homes, 0) * 100 * 100, 0) / 100 AS leaky_pct,
       CASE WHEN leaky > 0 THEN round_even(efficient / leaky * 100, 0) / 100
            WHEN n_homes > 0 THEN 'infinity'::DOUBLE END AS efficient_per_leaky,
       round_even(m * 100, 0) / 100 AS mean_price, round_even(s * 100, 0) / 100 AS std_price,
       round_even(s / nullif(m, 0) * 100 * 100, 0) / 100 AS cv_pct, n_sales,
       round_even(n_sales / sum(n_sales) OVER (PARTITION BY banding) * 100 * 100, 0) / 100 AS sales_share_pct,
       round_even(r * 1000, 0) / 1000 AS price_cert_corr
FROM (SELECT *, class_a + class_b + if(banding = 'size', 0, class_c) AS efficient, class_f + class_g AS leaky FROM sums)
