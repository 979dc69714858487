SELECT * FROM (
SELECT file_path, topic,
       CASE WHEN NOT coalesce(is_rec, false) THEN 'not_json'
            WHEN json_type(value, '$.index') IS NULL OR json_type(value, '$.unique_id') IS NULL OR json_type(value, '$.title') IS NULL OR json_type(value, '$.description') IS NULL OR json_type(value, '$.follower_count') IS NULL OR json_type(value, '$.poster_name') IS NULL OR json_type(value, '$.tag_list') IS NULL OR json_type(value, '$.is_image_or_video') IS NULL OR json_type(value, '$.image_src') IS NULL OR json_type(value, '$.save_location') IS NULL OR json_type(value, '$.category') IS NULL OR json_type(value, '$.downloaded') IS NULL THEN 'missing_field'
            WHEN (CASE WHEN json_type(value, '$.index') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.unique_id') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.title') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.description') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.follower_count') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.poster_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.tag_list') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.is_image_or_video') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.image_src') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.save_location') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.category') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.downloaded') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END) > 0 THEN 'wrong_type'
            WHEN len(list_filter(json_keys(value), lambda k: NOT list_contains(['index', 'unique_id', 'title', 'description', 'follower_count', 'poster_name', 'tag_list', 'is_image_or_video', 'image_src', 'save_location', 'category', 'downloaded'], k))) > 0 THEN 'extra_field'
       END AS reason, value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.pin' AND suffix(file_path, '.json'))
UNION ALL
SELECT file_path, topic,
       CASE WHEN NOT coalesce(is_rec, false) THEN 'not_json'
            WHEN json_type(value, '$.ind') IS NULL OR json_type(value, '$.timestamp') IS NULL OR json_type(value, '$.latitude') IS NULL OR json_type(value, '$.longitude') IS NULL OR json_type(value, '$.country') IS NULL THEN 'missing_field'
            WHEN (CASE WHEN json_type(value, '$.ind') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.timestamp') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.latitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.longitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.country') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END) > 0 THEN 'wrong_type'
            WHEN len(list_filter(json_keys(value), lambda k: NOT list_contains(['ind', 'timestamp', 'latitude', 'longitude', 'country'], k))) > 0 THEN 'extra_field'
       END AS reason, value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.geo' AND suffix(file_path, '.json'))
UNION ALL
SELECT file_path, topic,
       CASE WHEN NOT coalesce(is_rec, false) THEN 'not_json'
            WHEN json_type(value, '$.ind') IS NULL OR json_type(value, '$.first_name') IS NULL OR json_type(value, '$.last_name') IS NULL OR json_type(value, '$.age') IS NULL OR json_type(value, '$.date_joined') IS NULL THEN 'missing_field'
            WHEN (CASE WHEN json_type(value, '$.ind') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.first_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.last_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.age') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.date_joined') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END) > 0 THEN 'wrong_type'
            WHEN len(list_filter(json_keys(value), lambda k: NOT list_contains(['ind', 'first_name', 'last_name', 'age', 'date_joined'], k))) > 0 THEN 'extra_field'
       END AS reason, value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.user' AND suffix(file_path, '.json'))
) WHERE reason IS NOT NULL
