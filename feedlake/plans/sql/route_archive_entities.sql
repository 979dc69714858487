SELECT topic,
       CASE WHEN regexp_extract(topic, '([^.]*)$', 1) IN ('pin', 'geo', 'user') THEN regexp_extract(topic, '([^.]*)$', 1) END AS entity,
       count(*) FILTER (WHERE suffix(file_path, '.json')) AS files
FROM topic_messages GROUP BY topic
