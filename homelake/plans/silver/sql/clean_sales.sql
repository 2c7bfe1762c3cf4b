-- uses: parsed_sales
SELECT row_id, sale_date, sale_value, floor_area, sale_value / floor_area AS price_m2,
       dept[:2] || lpad(code_commune, greatest(3, length(code_commune))::INT, '0') AS commune,
       type_local AS property_type, dept,
       year(sale_date)::INT AS year, year(sale_date) || 'Q' || quarter(sale_date) AS quarter
FROM parsed_sales
WHERE passes
