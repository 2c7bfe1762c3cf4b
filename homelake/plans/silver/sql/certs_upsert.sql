-- uses: clean_certs
SELECT * EXCLUDE (record_id, updated_at, in_batch), record_id, updated_at,
       CASE WHEN bool_and(in_batch) OVER versions THEN 'inserted'
            WHEN bool_or(in_batch) OVER versions THEN 'updated'
            ELSE 'kept' END AS action
FROM (SELECT *, updated_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AS in_batch FROM clean_certs)
WHERE cert_id IS NOT NULL
WINDOW versions AS (PARTITION BY cert_id)
QUALIFY row_number() OVER (PARTITION BY cert_id ORDER BY updated_at DESC, record_id DESC) = 1
