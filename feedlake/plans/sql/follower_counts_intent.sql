WITH src AS (SELECT follower_count AS raw, follower_count AS fc_text, count(*) AS occurrences FROM pin_source GROUP BY follower_count)
-- include: intent
SELECT raw, fc_intent AS count, occurrences FROM intent
