SELECT target, count(*) AS sends, count(*) FILTER (WHERE status = 200) AS succeeded,
       count(*) FILTER (WHERE status IS DISTINCT FROM 200) AS failed
FROM send_receipts GROUP BY target
