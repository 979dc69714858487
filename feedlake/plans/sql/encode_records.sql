SELECT send_id, CAST(json_object('StreamName', target, 'Data', to_base64(encode(value)), 'PartitionKey', key) AS VARCHAR) AS body
FROM send_receipts
WHERE starts_with(target, 'streaming-') AND json_valid(value) AND json_type(value) = 'OBJECT'
