SELECT ind, first_name || ' ' || last_name AS user_name, age, date_joined AT TIME ZONE 'UTC' AS date_joined FROM user_source
