WITH r AS (
    SELECT topic, value, arrival_ts FROM topic_messages WHERE suffix(file_path, '.json') AND starts_with(topic, 'demo.')
), s AS (
    SELECT target, value, sent_at FROM send_receipts WHERE starts_with(target, 'demo.')
), m AS (
    SELECT r.topic, epoch_us(r.arrival_ts) - epoch_us(s.sent_at) AS lag_us
    FROM r ASOF LEFT JOIN s ON r.topic = s.target AND r.value = s.value AND r.arrival_ts >= s.sent_at
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE lag_us IS NULL) AS unmatched,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late, max(lag_us) / 1000000.0 AS max_lag_seconds
FROM m GROUP BY topic
