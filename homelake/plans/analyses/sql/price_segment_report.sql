-- uses: band_totals
SELECT * EXCLUDE (banding, sales_share_pct) FROM band_totals WHERE banding = 'segment'
