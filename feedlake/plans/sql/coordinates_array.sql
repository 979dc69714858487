SELECT ind, country, [latitude, longitude] AS coordinates, "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM geo_source
