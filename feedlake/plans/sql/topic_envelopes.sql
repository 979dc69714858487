SELECT file_path, topic, '{"records": [{"value": ' || value || '}]}' AS body
FROM topic_messages
WHERE starts_with(topic, 'demo.') AND suffix(file_path, '.json') AND json_valid(value) AND json_type(value) = 'OBJECT'
