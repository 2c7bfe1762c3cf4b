-- uses: silver_certs_load
SELECT * FROM silver_certs_load
