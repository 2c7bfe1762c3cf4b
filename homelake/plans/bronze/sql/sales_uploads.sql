-- The sales files that are landed, with their year and key.
SELECT file_id,
       CASE WHEN contains(file_name, '2020') THEN 2020
            WHEN contains(file_name, '2021') THEN 2021
            WHEN contains(file_name, '2022') THEN 2022
            WHEN contains(file_name, '2023') THEN 2023
            ELSE year(make_timestamp(epoch_us(modified_at))) END::INT AS upload_year,
       printf('dvf/%d/dvf_%d_%s_%s', upload_year, upload_year,
              strftime(make_timestamp(epoch_us(received_at)), '%Y%m%d_%H%M%S'), file_name) AS landing_key,
       header_line
FROM deed_files
WHERE regexp_matches(file_name, '\.(txt|TXT|csv|CSV)$')
