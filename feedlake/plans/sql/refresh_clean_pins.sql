WITH recs AS (
    SELECT value FROM topic_messages
    WHERE topic = 'demo.pin' AND suffix(file_path, '.json') AND json_valid(value) AND json_type(value) = 'OBJECT'
), raw AS (
    SELECT CASE WHEN json_type(value, '$.index') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.index') AS BIGINT) END AS ind,
           CASE WHEN json_type(value, '$.unique_id') = 'VARCHAR' THEN json_extract_string(value, '$.unique_id') END AS unique_id,
           CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
           CASE WHEN json_type(value, '$.description') = 'VARCHAR' THEN json_extract_string(value, '$.description') END AS description,
           CASE WHEN json_type(value, '$.follower_count') = 'VARCHAR' THEN regexp_replace(replace(replace(json_extract_string(value, '$.follower_count'), 'k', '000'), 'M', '000000'), '^\s+|\s+$', '', 'g') END AS fcs,
           CASE WHEN json_type(value, '$.poster_name') = 'VARCHAR' THEN json_extract_string(value, '$.poster_name') END AS poster_name,
           CASE WHEN json_type(value, '$.tag_list') = 'VARCHAR' THEN json_extract_string(value, '$.tag_list') END AS tag_list,
           CASE WHEN json_type(value, '$.is_image_or_video') = 'VARCHAR' THEN json_extract_string(value, '$.is_image_or_video') END AS is_image_or_video,
           CASE WHEN json_type(value, '$.image_src') = 'VARCHAR' THEN json_extract_string(value, '$.image_src') END AS image_src,
           CASE WHEN json_type(value, '$.save_location') = 'VARCHAR' THEN json_extract_string(value, '$.save_location') END AS save_location,
           CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN json_extract_string(value, '$.category') END AS category
    FROM recs
)
SELECT ind, coalesce(unique_id, 'None'), coalesce(title, 'None'), coalesce(description, 'None'),
       CASE WHEN regexp_full_match(fcs, '[+-]?\.\d*') THEN 0
            WHEN regexp_full_match(fcs, '([+-]?\d+)(\.\d*)?') THEN TRY_CAST(regexp_extract(fcs, '^([+-]?\d+)', 1) AS INTEGER)
       END AS follower_count,
       coalesce(poster_name, 'None'), coalesce(tag_list, 'None'), coalesce(is_image_or_video, 'None'),
       coalesce(image_src, 'None'), coalesce(save_location, 'None'), coalesce(category, 'None')
FROM raw
