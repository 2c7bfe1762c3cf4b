-- uses: clean_sales, clean_certs
SELECT dept, sum(sold)::BIGINT AS n_sales, sum(if(commune IS NULL, sold, 0))::BIGINT AS n_no_commune,
       sum(if(pairs > 0, sold, 0))::BIGINT AS n_matched, count(commune) AS n_communes,
       count(*) FILTER (pairs > 0) AS n_communes_matched, sum(pairs)::BIGINT AS n_pairs, max(pairs) AS max_commune_pairs
FROM (SELECT dept, commune, count(DISTINCT row_id) AS sold, count(record_id) AS pairs
      FROM clean_sales
      LEFT JOIN (SELECT commune, record_id FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]') USING (commune)
      GROUP BY ALL)
GROUP BY dept
