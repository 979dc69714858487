-- Intended follower count of column fc_text in CTE src, as column fc_intent.
, intent_parts AS (
    SELECT *, replace(regexp_replace(fc_text, '^\s+|\s+$', '', 'g'), ',', '') AS t FROM src
),
intent AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '(\d+\.?\d*|\.\d+)[kKmM]?') THEN
               CASE WHEN floor(TRY_CAST(coalesce(nullif(regexp_extract(t, '^(\d*)', 1), ''), '0') || '.' || regexp_extract(t, '^\d*\.?(\d{0,6})', 1) || '0' AS DECIMAL(38, 7))
                               * CASE lower(regexp_extract(t, '([kKmM])$', 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END) <= 2147483647
                    THEN CAST(floor(TRY_CAST(coalesce(nullif(regexp_extract(t, '^(\d*)', 1), ''), '0') || '.' || regexp_extract(t, '^\d*\.?(\d{0,6})', 1) || '0' AS DECIMAL(38, 7))
                               * CASE lower(regexp_extract(t, '([kKmM])$', 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END) AS INTEGER)
               END
           END AS fc_intent
    FROM intent_parts
)
