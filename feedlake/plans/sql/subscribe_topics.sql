SELECT file_path, topic, "partition", "offset", value FROM topic_messages
WHERE suffix(file_path, '.json') AND regexp_full_match(topic, 'demo\..*')
