SELECT file_path, 'pin' AS entity, coalesce(is_rec, false) AS is_record,
       CASE WHEN is_rec THEN CASE WHEN json_type(value, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.index') AS BIGINT) END END AS ind,
       CASE WHEN is_rec THEN CAST(CASE WHEN json_type(value, '$.index') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.unique_id') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.title') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.description') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.follower_count') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.poster_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.tag_list') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.is_image_or_video') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.image_src') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.save_location') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.category') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.downloaded') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END AS INTEGER) END AS bad_fields,
       CASE WHEN NOT coalesce(is_rec, false) THEN value END AS corrupt_value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.pin' AND suffix(file_path, '.json'))
UNION ALL
SELECT file_path, 'geo' AS entity, coalesce(is_rec, false) AS is_record,
       CASE WHEN is_rec THEN CASE WHEN json_type(value, '$.ind') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ind') AS BIGINT) END END AS ind,
       CASE WHEN is_rec THEN CAST(CASE WHEN json_type(value, '$.ind') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.timestamp') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.latitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.longitude') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.country') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END AS INTEGER) END AS bad_fields,
       CASE WHEN NOT coalesce(is_rec, false) THEN value END AS corrupt_value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.geo' AND suffix(file_path, '.json'))
UNION ALL
SELECT file_path, 'user' AS entity, coalesce(is_rec, false) AS is_record,
       CASE WHEN is_rec THEN CASE WHEN json_type(value, '$.ind') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ind') AS BIGINT) END END AS ind,
       CASE WHEN is_rec THEN CAST(CASE WHEN json_type(value, '$.ind') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.first_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.last_name') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.age') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 1 ELSE 0 END + CASE WHEN json_type(value, '$.date_joined') NOT IN ('NULL', 'VARCHAR') THEN 1 ELSE 0 END AS INTEGER) END AS bad_fields,
       CASE WHEN NOT coalesce(is_rec, false) THEN value END AS corrupt_value
FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_rec FROM topic_messages WHERE topic = 'demo.user' AND suffix(file_path, '.json'))
