WITH s AS (
    SELECT target AS stream_name, value AS text, count(*) AS s FROM send_receipts
    WHERE starts_with(target, 'streaming-') AND status = 200 GROUP BY 1, 2
), d AS (
    SELECT stream_name, regexp_replace(data, '[\r\n]', '', 'g') AS b FROM stream_records
), l AS (
    SELECT stream_name,
           CASE WHEN regexp_full_match(b, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                THEN TRY(decode(from_base64(b))) END AS text,
           count(*) AS l
    FROM d GROUP BY 1, 2
), j AS (
    SELECT coalesce(s.stream_name, l.stream_name) AS stream_name, coalesce(s.s, 0) AS s, coalesce(l.l, 0) AS l
    FROM s FULL OUTER JOIN l ON s.stream_name = l.stream_name AND s.text = l.text
)
SELECT stream_name, sum(s) AS sent, sum(l) AS landed, sum(greatest(s - l, 0)) AS missing, sum(greatest(l - s, 0)) AS surplus
FROM j GROUP BY stream_name
