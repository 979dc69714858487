-- One row per column of the three source tables.
SELECT 'pin_source' AS "table", 'index' AS "column", 1 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "index" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'unique_id' AS "column", 2 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "unique_id" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("unique_id", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'title' AS "column", 3 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "title" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("title", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'description' AS "column", 4 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "description" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("description", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'follower_count' AS "column", 5 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "follower_count" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("follower_count", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'poster_name' AS "column", 6 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "poster_name" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("poster_name", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'tag_list' AS "column", 7 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "tag_list" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("tag_list", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'is_image_or_video' AS "column", 8 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "is_image_or_video" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("is_image_or_video", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'image_src' AS "column", 9 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "image_src" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("image_src", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'save_location' AS "column", 10 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "save_location" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("save_location", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'category' AS "column", 11 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "category" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("category", '^\s+|\s+$', '', 'g') = '') AS blanks FROM pin_source
UNION ALL
SELECT 'pin_source' AS "table", 'downloaded' AS "column", 12 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "downloaded" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM pin_source
UNION ALL
SELECT 'geo_source' AS "table", 'ind' AS "column", 1 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "ind" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM geo_source
UNION ALL
SELECT 'geo_source' AS "table", 'timestamp' AS "column", 2 AS position, 'timestamp' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM geo_source
UNION ALL
SELECT 'geo_source' AS "table", 'latitude' AS "column", 3 AS position, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "latitude" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM geo_source
UNION ALL
SELECT 'geo_source' AS "table", 'longitude' AS "column", 4 AS position, 'double' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "longitude" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM geo_source
UNION ALL
SELECT 'geo_source' AS "table", 'country' AS "column", 5 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "country" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("country", '^\s+|\s+$', '', 'g') = '') AS blanks FROM geo_source
UNION ALL
SELECT 'user_source' AS "table", 'ind' AS "column", 1 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "ind" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM user_source
UNION ALL
SELECT 'user_source' AS "table", 'first_name' AS "column", 2 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "first_name" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("first_name", '^\s+|\s+$', '', 'g') = '') AS blanks FROM user_source
UNION ALL
SELECT 'user_source' AS "table", 'last_name' AS "column", 3 AS position, 'string' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "last_name" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_replace("last_name", '^\s+|\s+$', '', 'g') = '') AS blanks FROM user_source
UNION ALL
SELECT 'user_source' AS "table", 'age' AS "column", 4 AS position, 'bigint' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "age" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM user_source
UNION ALL
SELECT 'user_source' AS "table", 'date_joined' AS "column", 5 AS position, 'timestamp' AS data_type, count(*) AS rows, count(*) FILTER (WHERE "date_joined" IS NULL) AS nulls, CAST(NULL AS BIGINT) AS blanks FROM user_source
