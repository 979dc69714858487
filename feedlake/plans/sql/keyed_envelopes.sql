SELECT send_id, '{"stream-name": ' || to_json(target) || ', "Data": ' || value || ', "PartitionKey": ' || coalesce(CAST(to_json(key) AS VARCHAR), 'null') || '}' AS body
FROM send_receipts
WHERE starts_with(target, 'streaming-') AND json_valid(value) AND json_type(value) = 'OBJECT'
