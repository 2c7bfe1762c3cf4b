-- uses: band_totals
SELECT * EXCLUDE (banding, n_sales, sales_share_pct, price_cert_corr) FROM band_totals WHERE banding = 'type'
