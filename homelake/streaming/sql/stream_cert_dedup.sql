-- uses: silver_certs_load
SELECT DISTINCT * EXCLUDE (page_key, record_no) FROM silver_certs_load WHERE cert_id IS NOT NULL
