-- uses: gold_market_indicators
SELECT year, quarter, energy_class, coalesce(sum(n), 0)::BIGINT AS n_certs
FROM (SELECT year, quarter, unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS energy_class,
             unnest([class_a, class_b, class_c, class_d, class_e, class_f, class_g]) AS n
      FROM gold_market_indicators)
GROUP BY ALL
