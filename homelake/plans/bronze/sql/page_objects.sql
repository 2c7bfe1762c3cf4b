-- uses: readable_pages
SELECT page_key, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM readable_pages
