SELECT topic, "partition",
       count(*) FILTER (WHERE suffix(file_path, '.json')) AS json_files,
       count(*) FILTER (WHERE NOT suffix(file_path, '.json')) AS other_files,
       coalesce(sum(CASE WHEN suffix(file_path, '.json') THEN coalesce(octet_length(encode(value)), 0) END), 0) AS value_bytes,
       min(CASE WHEN suffix(file_path, '.json') THEN "offset" END) AS min_offset,
       max(CASE WHEN suffix(file_path, '.json') THEN "offset" END) AS max_offset
FROM topic_messages GROUP BY topic, "partition"
