WITH src AS (SELECT *, follower_count AS fc_text FROM pin_source)
-- include: intent
SELECT index AS ind,
       CASE WHEN regexp_replace(unique_id, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN unique_id END,
       CASE WHEN regexp_replace(title, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN title END,
       CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN description END,
       fc_intent AS follower_count,
       CASE WHEN regexp_replace(poster_name, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN poster_name END,
       CASE WHEN regexp_replace(tag_list, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN tag_list END,
       CASE WHEN regexp_replace(is_image_or_video, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN is_image_or_video END,
       CASE WHEN regexp_replace(image_src, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN image_src END,
       CASE WHEN regexp_replace(save_location, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN save_location END,
       CASE WHEN regexp_replace(category, '^\s+|\s+$', '', 'g') NOT IN ('', 'n/a') THEN category END
FROM intent
