-- include: posts
SELECT country, poster_name, follower_count FROM (
    SELECT country, poster_name, follower_count,
           row_number() OVER (PARTITION BY country ORDER BY follower_count DESC, poster_name COLLATE "binary") AS rk
    FROM posts WHERE country IS NOT NULL AND follower_count IS NOT NULL
) WHERE rk = 1
