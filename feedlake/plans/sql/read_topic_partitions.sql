SELECT file_path, "partition", "offset", value FROM topic_messages
WHERE topic = 'demo.pin' AND suffix(file_path, '.json')
