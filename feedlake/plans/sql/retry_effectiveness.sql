WITH f AS (
    SELECT f.target, (
        SELECT min(epoch_us(s.sent_at)) FROM send_receipts s
        WHERE s.status = 200 AND s.target = f.target AND s.value = f.value AND s.sent_at >= f.sent_at
          AND (s.key IS NULL OR f.key IS NULL OR s.key = f.key)
    ) - epoch_us(f.sent_at) AS rec_us
    FROM send_receipts f WHERE f.status IS DISTINCT FROM 200
)
SELECT target, count(*) AS failed, count(rec_us) AS recovered, count(rec_us) / count(*) AS recovered_share,
       CAST(quantile_disc(rec_us / 1000000.0, 0.5) AS DOUBLE) AS median_recovery_seconds
FROM f GROUP BY target
