-- include: posts
SELECT category, is_image_or_video, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM pins GROUP BY 1, 2
