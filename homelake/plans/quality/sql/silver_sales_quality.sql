-- uses: clean_sales
SELECT column_name, n_rows, n_null, round_even(n_null / nullif(n_rows, 0) * 100 * 10, 0) / 10 AS null_pct,
       min_value, max_value
FROM (SELECT unnest(['sale_value', 'floor_area', 'price_m2', 'sale_date', 'commune', 'property_type', 'dept', 'year',
                     'quarter']) AS column_name,
             count(*) AS n_rows,
             count(*) - unnest([count(sale_value), count(floor_area), count(price_m2), count(sale_date), count(commune),
                                count(property_type), count(dept), count(year), count(quarter)]) AS n_null,
             unnest([min(sale_value), min(floor_area), min(price_m2)]) AS min_value,
             unnest([max(sale_value), max(floor_area), max(price_m2)]) AS max_value
      FROM clean_sales)
