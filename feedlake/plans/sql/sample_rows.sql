WITH p AS (SELECT index, row_number() OVER (ORDER BY index) - 1 AS pos FROM pin_source),
d AS (
    SELECT i AS draw, CAST(('0x' || substr(md5('100:' || CAST(i AS VARCHAR)), 1, 15)) AS BIGINT) % (SELECT count(*) FROM pin_source) AS pos
    FROM range(1000) t(i)
)
SELECT draw, index FROM d JOIN p USING (pos)
