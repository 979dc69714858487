-- include: posts
SELECT CAST(year(date_joined) AS INTEGER) AS join_year, count(*) AS number_users
FROM posts WHERE date_joined IS NOT NULL GROUP BY 1
