SELECT f.send_id, f.target, f.key, f.value, f.status, f.sent_at AT TIME ZONE 'UTC' AS sent_at
FROM send_receipts f
WHERE f.status IS DISTINCT FROM 200
  AND NOT EXISTS (
      SELECT 1 FROM send_receipts s
      WHERE s.status = 200 AND s.target = f.target AND s.value = f.value AND s.sent_at >= f.sent_at
        AND (s.key IS NULL OR f.key IS NULL OR s.key = f.key)
  )
