SELECT index, coalesce(unique_id, 'None'), coalesce(title, 'None'), coalesce(description, 'None'),
       coalesce(follower_count, 'None'), coalesce(poster_name, 'None'), coalesce(tag_list, 'None'),
       coalesce(is_image_or_video, 'None'), coalesce(image_src, 'None'), coalesce(save_location, 'None'),
       coalesce(category, 'None'), downloaded
FROM pin_source
