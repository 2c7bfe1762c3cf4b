-- uses: clean_sales, parsed_sales, sale_cert_match
WITH sales AS (
    SELECT min(row_id) AS sale_id, commune, parcel, sale_date, quarter, sale_value / sum(floor_area) AS price,
           first(energy_class ORDER BY floor_area DESC, row_id) FILTER (energy_class IS NOT NULL) AS rating
    FROM clean_sales
    JOIN (SELECT row_id, parcelle AS parcel FROM parsed_sales) USING (row_id)
    LEFT JOIN (SELECT row_id, energy_class FROM sale_cert_match) USING (row_id)
    WHERE commune IS NOT NULL AND parcel IS NOT NULL
    GROUP BY dept, commune, parcel, sale_date, quarter, sale_value
), pairs AS (
    SELECT lag(quarter) OVER history AS earlier, quarter AS later, price / lag(price) OVER history AS growth,
           ['improved', 'unchanged', 'worsened'][2 + sign(ascii(rating) - lag(ascii(rating)) OVER history)]
               AS class_change
    FROM sales WHERE price > 0
    WINDOW history AS (PARTITION BY commune, parcel ORDER BY sale_date, sale_id)
), compared AS (
    SELECT *, growth / median(if(class_change = 'unchanged', growth, NULL)) OVER (PARTITION BY earlier, later) AS effect
    FROM pairs WHERE earlier <> later
)
SELECT class_change, count(growth) AS n_pairs, median(growth) AS median_growth,
       count(effect) AS n_compared, median(effect) AS effect_factor
FROM (VALUES ('improved'), ('unchanged'), ('worsened')) changes(class_change) LEFT JOIN compared USING (class_change)
GROUP BY class_change
