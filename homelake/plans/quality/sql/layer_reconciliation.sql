-- uses: parsed_sales, parsed_certs, clean_sales, clean_certs, gold_market_indicators
WITH entries AS (
    SELECT 'sales' AS dataset, coalesce(dept, '') AS dept, 1 AS raw FROM parsed_sales
    UNION ALL BY NAME SELECT 'certs' AS dataset, coalesce(dept, '') AS dept, 1 AS raw FROM parsed_certs
    UNION ALL BY NAME SELECT 'sales' AS dataset, dept, 1 AS silver FROM clean_sales
    UNION ALL BY NAME
    SELECT 'certs' AS dataset, dept, 1 AS silver,
        coalesce(energy_class, '') SIMILAR TO '[A-G]' AS rated, n_sales IS NULL AS unsold
    FROM clean_certs LEFT JOIN gold_market_indicators USING (dept, quarter)
    UNION ALL BY NAME
    SELECT unnest(['sales', 'certs']) AS dataset, dept, unnest([n_sales, n_certs]) AS gold FROM gold_market_indicators
)
SELECT dataset, dept, count(raw) AS n_raw, count(raw) - count(silver) AS n_rejected, count(silver) AS n_silver,
       count(*) FILTER (NOT rated) AS n_unrated, count(*) FILTER (rated AND unsold) AS n_no_sales,
       coalesce(sum(gold), 0)::BIGINT AS n_gold
FROM entries
GROUP BY ALL
HAVING n_raw > 0
