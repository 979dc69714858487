WITH texts AS (
    SELECT DISTINCT CASE WHEN topic = 'demo.geo' THEN json_extract_string(value, '$.timestamp') ELSE json_extract_string(value, '$.date_joined') END AS raw
    FROM topic_messages
    WHERE topic IN ('demo.geo', 'demo.user') AND suffix(file_path, '.json') AND json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, CASE WHEN topic = 'demo.geo' THEN '$.timestamp' ELSE '$.date_joined' END) = 'VARCHAR'
),
parts AS (
    SELECT raw,
           regexp_extract(raw, '^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(([+-])(\d{2}):(\d{2}))?)?$',
                          ['y', 'mo', 'd', 't', 'h', 'mi', 's', 'f', 'o', 'sign', 'oh', 'om']) AS g,
           regexp_full_match(raw, '(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(([+-])(\d{2}):(\d{2}))?)?') AS ok
    FROM texts
)
SELECT raw,
       CASE WHEN ok AND coalesce(TRY_CAST(nullif(g.h, '') AS INTEGER), 0) < 24
                 AND coalesce(TRY_CAST(nullif(g.mi, '') AS INTEGER), 0) < 60
                 AND coalesce(TRY_CAST(nullif(g.s, '') AS INTEGER), 0) < 60
                 AND (g.o = '' OR (TRY_CAST(g.oh AS INTEGER) < 24 AND TRY_CAST(g.om AS INTEGER) < 60))
            THEN CAST(TRY_CAST(g.y || '-' || g.mo || '-' || g.d AS DATE) AS TIMESTAMP)
                 + to_microseconds(CAST(round((coalesce(TRY_CAST(nullif(g.h, '') AS BIGINT), 0) * 3600
                                 + coalesce(TRY_CAST(nullif(g.mi, '') AS BIGINT), 0) * 60
                                 + coalesce(TRY_CAST(nullif(g.s || g.f, '') AS DECIMAL(18, 6)), 0)
                                 - CASE WHEN g.o = '' THEN 0 ELSE (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END)
                                       * (TRY_CAST(g.oh AS BIGINT) * 3600 + TRY_CAST(g.om AS BIGINT) * 60) END) * 1000000) AS BIGINT))
       END AS parsed
FROM parts
