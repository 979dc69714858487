-- include: posts
-- include: age
, counts AS (
    SELECT age_group, category, count(*) AS n FROM aged
    WHERE age_group IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
)
SELECT age_group, category, n AS category_count FROM (
    SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY n DESC, category COLLATE "binary") AS rk FROM counts
) WHERE rk = 1
