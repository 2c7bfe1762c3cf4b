-- The pages that are one JSON array of objects, with their records as a list.
SELECT page_key, records
FROM (SELECT page_key, CASE WHEN json_valid(page_body) THEN page_body END AS body,
             CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS records
      FROM cert_pages)
WHERE len([record FOR record IN records IF json_type(record) IS DISTINCT FROM 'OBJECT']) = 0
