-- include: posts
, counts AS (
    SELECT country, category, count(*) AS n FROM posts
    WHERE country IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT country, category, n AS category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY n DESC, category COLLATE "binary") AS rk FROM counts
) WHERE rk = 1
