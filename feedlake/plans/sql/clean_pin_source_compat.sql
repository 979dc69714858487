WITH s AS (
    SELECT *, regexp_replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '^\s+|\s+$', '', 'g') AS fcs
    FROM pin_source
)
SELECT index AS ind, coalesce(unique_id, 'None'), coalesce(title, 'None'), coalesce(description, 'None'),
       CASE WHEN regexp_full_match(fcs, '[+-]?\.\d*') THEN 0
            WHEN regexp_full_match(fcs, '([+-]?\d+)(\.\d*)?') THEN TRY_CAST(regexp_extract(fcs, '^([+-]?\d+)', 1) AS INTEGER)
       END AS follower_count,
       coalesce(poster_name, 'None'), coalesce(tag_list, 'None'), coalesce(is_image_or_video, 'None'),
       coalesce(image_src, 'None'), coalesce(save_location, 'None'), coalesce(category, 'None')
FROM s
