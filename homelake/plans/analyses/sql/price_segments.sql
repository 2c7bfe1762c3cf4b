-- uses: banded_depts
SELECT dept, price_segment AS band, mean_price, std_price, min_price, max_price, overall_mean, overall_std,
       n_quarters, n_sales, n_certs
FROM banded_depts
