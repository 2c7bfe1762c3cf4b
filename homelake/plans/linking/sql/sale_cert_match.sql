-- uses: clean_sales, clean_certs
SELECT row_id, sale.dept, sale.quarter, property_type, floor_area, price_m2, record_id, issued_on, energy_class
FROM clean_sales sale
LEFT JOIN (SELECT * FROM clean_certs WHERE energy_class SIMILAR TO '[A-G]') cert
       ON sale.commune = cert.commune AND building_type = property_type AND floor(heated_area) = floor(floor_area)
      AND issued_on BETWEEN sale_date - 365 AND sale_date
WHERE property_type IN ('Maison', 'Appartement')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_on DESC, record_id DESC) = 1
