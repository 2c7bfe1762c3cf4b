-- uses: band_totals
SELECT * EXCLUDE (banding, cv_pct, n_sales) FROM band_totals WHERE banding = 'density'
