WITH r AS (
    SELECT topic, "partition", value, arrival_ts FROM topic_messages WHERE suffix(file_path, '.json') AND starts_with(topic, 'demo.')
), s AS (
    SELECT target, value, sent_at FROM send_receipts WHERE starts_with(target, 'demo.')
), m AS (
    SELECT r.topic, r."partition", (epoch_us(r.arrival_ts) - epoch_us(s.sent_at)) / 1000000.0 AS lag
    FROM r ASOF LEFT JOIN s ON r.topic = s.target AND r.value = s.value AND r.arrival_ts >= s.sent_at
)
SELECT topic, "partition", count(*) AS records, count(lag) AS matched,
       CAST(quantile_disc(lag, 0.5) AS DOUBLE) AS median_lag_seconds, CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM m GROUP BY topic, "partition"
