WITH m AS (SELECT least((SELECT count(*) FROM pin_source), (SELECT count(*) FROM geo_source), (SELECT count(*) FROM user_source)) AS m),
p AS (SELECT index, row_number() OVER (ORDER BY index) - 1 AS pos FROM pin_source),
g AS (SELECT ind, row_number() OVER (ORDER BY ind) - 1 AS pos FROM geo_source),
u AS (SELECT ind, row_number() OVER (ORDER BY ind) - 1 AS pos FROM user_source),
d AS (
    SELECT i AS draw, CAST(('0x' || substr(md5('100:' || CAST(i AS VARCHAR)), 1, 15)) AS BIGINT) % (SELECT m FROM m) AS pos
    FROM range(1000) t(i)
)
SELECT draw, p.index AS pin_index, g.ind AS geo_ind, u.ind AS user_ind
FROM d JOIN p USING (pos) JOIN g USING (pos) JOIN u USING (pos)
