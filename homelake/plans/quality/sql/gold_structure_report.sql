-- uses: gold_market_indicators
SELECT column_name,
       CASE WHEN column_name IN ('dept', 'year', 'quarter') THEN 'string'
            WHEN column_name SIMILAR TO '.*_(m2|pct)' THEN 'double' ELSE 'bigint' END AS data_type,
       column_name IN ('dept', 'quarter') AS is_partition, len(found) AS n_distinct,
       CASE WHEN column_name IN ('year', 'n_sales', 'median_price_m2', 'n_certs')
            THEN list_sort(list_distinct([try_cast(value AS BIGINT) FOR value IN found])) END AS distinct_values
FROM (UNPIVOT (SELECT coalesce(list_distinct(list(COLUMNS(*)))::VARCHAR[], []) FROM gold_market_indicators)
      ON COLUMNS(*) INTO NAME column_name VALUE found)
