, aged AS (
    SELECT *, CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN '<18' WHEN age <= 24 THEN '18-24'
                   WHEN age <= 34 THEN '25-34' WHEN age <= 49 THEN '35-49' ELSE '50+' END AS age_group
    FROM posts
)
