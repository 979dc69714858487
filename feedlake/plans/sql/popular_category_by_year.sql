-- include: posts
, counts AS (
    SELECT CAST(year("timestamp") AS INTEGER) AS post_year, category, count(*) AS n FROM posts
    WHERE "timestamp" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT post_year, category, n AS category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY post_year ORDER BY n DESC, category COLLATE "binary") AS rk FROM counts
) WHERE rk = 1
