SELECT 'geo' AS source, ind,
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond("timestamp") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond("timestamp") % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS iso
FROM geo_source
UNION ALL
SELECT 'user', ind,
       strftime(date_joined AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN microsecond(date_joined) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(date_joined) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
FROM user_source
