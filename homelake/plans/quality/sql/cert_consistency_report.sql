-- uses: clean_certs
SELECT dept, count(*) AS n_rows, count(DISTINCT record_id) AS n_records, count(DISTINCT cert_id) AS n_cert_ids,
       count(*) - count(cert_id) AS n_no_id,
       count(*) - count(*) FILTER (energy_class SIMILAR TO '[A-G]') AS n_bad_class,
       count(*) - count(*) FILTER (well_formed) AS n_bad_commune,
       count(*) FILTER (well_formed AND commune[:2] <> dept[:2]) AS n_other_dept
FROM (SELECT *, regexp_full_match(commune, '(\d\d|2A|2B)\d\d\d') AS well_formed FROM clean_certs)
GROUP BY dept
