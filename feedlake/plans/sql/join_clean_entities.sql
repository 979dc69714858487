-- include: posts
SELECT ind, category, follower_count, poster_name, country, coordinates, "timestamp", user_name, age, date_joined
FROM posts
