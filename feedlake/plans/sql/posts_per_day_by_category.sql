-- include: posts
SELECT CAST("timestamp" AS DATE) AS day, category, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST("timestamp" AS DATE)) AS share_of_day
FROM posts WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
