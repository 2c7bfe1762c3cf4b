-- uses: band_totals
SELECT * EXCLUDE (banding, mean_price, std_price, cv_pct, n_sales, sales_share_pct, price_cert_corr)
FROM band_totals WHERE banding = 'size'
