-- Archived records of the demo topics, reduced to the latest copy per id and cleaned.
WITH recs AS (
    SELECT topic, file_path, arrival_ts, value
    FROM topic_messages
    WHERE suffix(file_path, '.json') AND topic IN ('demo.pin', 'demo.geo', 'demo.user')
      AND json_valid(value) AND json_type(value) = 'OBJECT'
),
typed AS (
    SELECT topic, file_path, arrival_ts, value,
           CASE WHEN json_type(value, '$.' || CASE WHEN topic = 'demo.pin' THEN 'index' ELSE 'ind' END) IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(value, '$.' || CASE WHEN topic = 'demo.pin' THEN 'index' ELSE 'ind' END) AS BIGINT) END AS id
    FROM recs
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, id ORDER BY arrival_ts DESC, file_path DESC) AS rn
        FROM typed WHERE id IS NOT NULL
    ) WHERE rn = 1
),
pin_raw AS (
    SELECT id AS ind, arrival_ts,
           CASE WHEN json_type(value, '$.unique_id') = 'VARCHAR' THEN json_extract_string(value, '$.unique_id') END AS unique_id,
           CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title,
           CASE WHEN json_type(value, '$.description') = 'VARCHAR' THEN json_extract_string(value, '$.description') END AS description,
           CASE WHEN json_type(value, '$.follower_count') = 'VARCHAR' THEN json_extract_string(value, '$.follower_count') END AS fc,
           CASE WHEN json_type(value, '$.poster_name') = 'VARCHAR' THEN json_extract_string(value, '$.poster_name') END AS poster_name,
           CASE WHEN json_type(value, '$.tag_list') = 'VARCHAR' THEN json_extract_string(value, '$.tag_list') END AS tag_list,
           CASE WHEN json_type(value, '$.is_image_or_video') = 'VARCHAR' THEN json_extract_string(value, '$.is_image_or_video') END AS is_image_or_video,
           CASE WHEN json_type(value, '$.image_src') = 'VARCHAR' THEN json_extract_string(value, '$.image_src') END AS image_src,
           CASE WHEN json_type(value, '$.save_location') = 'VARCHAR' THEN json_extract_string(value, '$.save_location') END AS save_location,
           CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN json_extract_string(value, '$.category') END AS category
    FROM firsts WHERE topic = 'demo.pin'
),
pin_fc AS (
    SELECT *, regexp_replace(replace(replace(fc, 'k', '000'), 'M', '000000'), '^\s+|\s+$', '', 'g') AS fcs FROM pin_raw
),
pins AS (
    SELECT ind, arrival_ts AT TIME ZONE 'UTC' AS last_arrival,
           coalesce(unique_id, 'None') AS unique_id, coalesce(title, 'None') AS title,
           coalesce(description, 'None') AS description,
           CASE WHEN regexp_full_match(fcs, '[+-]?\.\d*') THEN 0
                WHEN regexp_full_match(fcs, '([+-]?\d+)(\.\d*)?') THEN TRY_CAST(regexp_extract(fcs, '^([+-]?\d+)', 1) AS INTEGER)
           END AS follower_count,
           coalesce(poster_name, 'None') AS poster_name, coalesce(tag_list, 'None') AS tag_list,
           coalesce(is_image_or_video, 'None') AS is_image_or_video, coalesce(image_src, 'None') AS image_src,
           coalesce(save_location, 'None') AS save_location, coalesce(category, 'None') AS category
    FROM pin_fc
),
geos AS (
    SELECT id AS ind,
           CASE WHEN json_type(value, '$.country') = 'VARCHAR' THEN json_extract_string(value, '$.country') END AS country,
           CASE WHEN json_type(value, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.latitude') AS DOUBLE) END AS latitude,
           CASE WHEN json_type(value, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(value, '$.longitude') AS DOUBLE) END AS longitude,
           CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN json_extract_string(value, '$.timestamp') END AS ts_text
    FROM firsts WHERE topic = 'demo.geo'
),
users AS (
    SELECT id AS ind,
           CASE WHEN json_type(value, '$.first_name') = 'VARCHAR' THEN json_extract_string(value, '$.first_name') END AS first_name,
           CASE WHEN json_type(value, '$.last_name') = 'VARCHAR' THEN json_extract_string(value, '$.last_name') END AS last_name,
           CASE WHEN json_type(value, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(value, '$.age') AS BIGINT) END AS age,
           CASE WHEN json_type(value, '$.date_joined') = 'VARCHAR' THEN json_extract_string(value, '$.date_joined') END AS dj_text
    FROM firsts WHERE topic = 'demo.user'
),
posts AS (
    SELECT p.ind, p.category, p.follower_count, p.poster_name, g.country,
           [g.latitude, g.longitude] AS coordinates,
           TRY_CAST(g.ts_text AS TIMESTAMP) AS "timestamp",
           u.first_name || ' ' || u.last_name AS user_name, u.age,
           TRY_CAST(u.dj_text AS TIMESTAMP) AS date_joined
    FROM pins p JOIN geos g USING (ind) JOIN users u USING (ind)
)
