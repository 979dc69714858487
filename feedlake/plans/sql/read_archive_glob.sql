SELECT file_path, topic, "partition", value FROM topic_messages
WHERE regexp_full_match(regexp_extract(file_path, '([^/]*)$', 1), '.*\.json')
