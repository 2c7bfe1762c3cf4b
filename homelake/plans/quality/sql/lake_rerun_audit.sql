SELECT folder, count(*) AS n_files, count(DISTINCT day) AS n_days, last_day,
       count(*) FILTER (day < last_day) AS n_stale, sum(size_bytes) FILTER (day < last_day)::BIGINT AS stale_bytes
FROM (SELECT size_bytes, regexp_replace(object_path, '[^/]*$', '') AS folder,
             make_timestamp(epoch_us(modified_at))::DATE AS day, max(day) OVER (PARTITION BY folder) AS last_day
      FROM lake_objects WHERE regexp_matches(object_path, '^(silver|gold)/') AND object_path LIKE '%.parquet')
GROUP BY folder, last_day
HAVING n_days > 1
