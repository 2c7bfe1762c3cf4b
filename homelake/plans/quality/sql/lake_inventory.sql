SELECT depth, array_to_string(segments[:depth], '/') AS path_prefix, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS n_bytes, max(modified_at) AS last_modified
FROM (SELECT *, string_split(object_path, '/') AS segments, unnest([1, 2, 3]) AS depth FROM lake_objects)
WHERE len(segments) >= depth
GROUP BY ALL
