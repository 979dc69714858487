-- include: posts
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
       image_src, save_location, category, first_arrival
FROM pins
