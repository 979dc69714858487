-- include: posts
SELECT category, country, count(*) AS posts, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_of_country
FROM posts GROUP BY category, country
