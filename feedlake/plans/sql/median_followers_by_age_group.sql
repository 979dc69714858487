-- include: posts
-- include: age
SELECT age_group, CAST(median(follower_count) AS DOUBLE) AS median_follower_count
FROM aged WHERE age_group IS NOT NULL AND follower_count IS NOT NULL GROUP BY 1
