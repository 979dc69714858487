SELECT index,
       CASE WHEN regexp_replace(unique_id, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN unique_id END AS unique_id,
       CASE WHEN regexp_replace(title, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN title END AS title,
       CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN description END AS description,
       CASE WHEN regexp_replace(follower_count, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN follower_count END AS follower_count,
       CASE WHEN regexp_replace(poster_name, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN poster_name END AS poster_name,
       CASE WHEN regexp_replace(tag_list, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN tag_list END AS tag_list,
       CASE WHEN regexp_replace(is_image_or_video, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN is_image_or_video END AS is_image_or_video,
       CASE WHEN regexp_replace(image_src, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN image_src END AS image_src,
       CASE WHEN regexp_replace(save_location, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN save_location END AS save_location,
       CASE WHEN regexp_replace(category, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN category END AS category,
       downloaded
FROM pin_source
