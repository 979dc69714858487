WITH s AS (
    SELECT follower_count AS raw, count(*) AS occurrences,
           regexp_replace(replace(replace(follower_count, 'k', '000'), 'M', '000000'), '^\s+|\s+$', '', 'g') AS fcs
    FROM pin_source GROUP BY follower_count
)
SELECT raw,
       CASE WHEN regexp_full_match(fcs, '[+-]?\.\d*') THEN 0
            WHEN regexp_full_match(fcs, '([+-]?\d+)(\.\d*)?') THEN TRY_CAST(regexp_extract(fcs, '^([+-]?\d+)', 1) AS INTEGER)
       END AS count,
       occurrences
FROM s
