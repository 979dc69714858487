-- include: posts
SELECT CAST(year(date_joined) AS INTEGER) AS join_year, CAST(median(follower_count) AS DOUBLE) AS median_follower_count
FROM posts WHERE date_joined IS NOT NULL AND follower_count IS NOT NULL GROUP BY 1
