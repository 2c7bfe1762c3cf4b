-- uses: banded_depts
SELECT dept, density_band AS band, mean_price, std_price, overall_mean, n_quarters, n_sales, n_certs FROM banded_depts
