WITH d AS (
    SELECT stream_name, shard_id, approximate_arrival_ts, regexp_replace(data, '[\r\n]', '', 'g') AS b FROM stream_records
), r AS (
    SELECT stream_name, shard_id, approximate_arrival_ts,
           CASE WHEN regexp_full_match(b, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN TRY(decode(from_base64(b))) END AS value
    FROM d
), s AS (
    SELECT target, value, sent_at FROM send_receipts WHERE starts_with(target, 'streaming-') AND status = 200
), m AS (
    SELECT r.stream_name, r.shard_id, (epoch_us(r.approximate_arrival_ts) - epoch_us(s.sent_at)) / 1000000.0 AS lag
    FROM r ASOF LEFT JOIN s ON r.stream_name = s.target AND r.value = s.value AND r.approximate_arrival_ts >= s.sent_at
)
SELECT stream_name, shard_id, count(*) AS records, count(lag) AS matched,
       CAST(quantile_disc(lag, 0.5) AS DOUBLE) AS median_lag_seconds, CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM m GROUP BY stream_name, shard_id
