WITH s AS (
    SELECT target AS topic, value AS text, count(*) AS s FROM send_receipts
    WHERE starts_with(target, 'demo.') AND status = 200 GROUP BY 1, 2
), l AS (
    SELECT topic, value AS text, count(*) AS l FROM topic_messages
    WHERE suffix(file_path, '.json') AND starts_with(topic, 'demo.') GROUP BY 1, 2
), j AS (
    SELECT coalesce(s.topic, l.topic) AS topic, coalesce(s.s, 0) AS s, coalesce(l.l, 0) AS l
    FROM s FULL OUTER JOIN l ON s.topic = l.topic AND s.text = l.text
)
SELECT topic, sum(s) AS sent, sum(l) AS landed, sum(greatest(s - l, 0)) AS missing, sum(greatest(l - s, 0)) AS surplus
FROM j GROUP BY topic
