-- uses: gold_market_indicators, clean_sales, clean_certs
SELECT gold.*, CASE WHEN only_new THEN 'inserted' WHEN new_sale OR new_cert THEN 'updated' ELSE 'kept' END AS action
FROM gold_market_indicators gold
JOIN (SELECT dept, quarter, min(loaded_at) >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AS only_new,
             max(loaded_at) >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AS new_sale
      FROM clean_sales JOIN deed_records USING (row_id) GROUP BY ALL) USING (dept, quarter)
LEFT JOIN (SELECT dept, quarter, max(updated_at) >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AS new_cert
           FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]' GROUP BY ALL) USING (dept, quarter)
