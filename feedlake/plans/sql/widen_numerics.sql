SELECT CAST(ind AS DOUBLE) AS ind, first_name, last_name, CAST(age AS DOUBLE) AS age, date_joined AT TIME ZONE 'UTC' AS date_joined FROM user_source
