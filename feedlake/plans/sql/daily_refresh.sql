SELECT CASE topic WHEN 'demo.pin' THEN 'pin' WHEN 'demo.geo' THEN 'geo' ELSE 'user' END AS entity,
       count(*) AS files_read,
       count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) AS rows_written,
       count(*) FILTER (WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END) AS rows_quarantined
FROM topic_messages
WHERE topic IN ('demo.pin', 'demo.geo', 'demo.user') AND suffix(file_path, '.json')
GROUP BY 1
