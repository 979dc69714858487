-- include: posts
, tags AS (
    SELECT DISTINCT ind, regexp_replace(t, '^\s+|\s+$', '', 'g') AS tag
    FROM pins, unnest(string_split(tag_list, ',')) AS u(t)
    WHERE tag_list IS NOT NULL AND tag_list <> 'None'
),
kept AS (SELECT * FROM tags WHERE tag NOT IN ('', 'n/a')),
counts AS (
    SELECT a.tag, b.tag AS related_tag, count(*) AS posts_together
    FROM kept a JOIN kept b ON a.ind = b.ind AND a.tag <> b.tag GROUP BY 1, 2
)
SELECT tag, related_tag, posts_together, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY posts_together DESC, related_tag COLLATE "binary") AS rk FROM counts
) WHERE rk <= 10
