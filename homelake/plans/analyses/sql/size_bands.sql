-- uses: banded_depts
SELECT dept, size_band AS band, mean_price, std_price, overall_mean, n_quarters, price_cert_corr FROM banded_depts
