SELECT * FROM (
    SELECT ind, latitude, longitude,
           CASE WHEN latitude IS NULL THEN 'null_latitude' WHEN longitude IS NULL THEN 'null_longitude'
                WHEN latitude < -90 OR latitude > 90 THEN 'latitude_range'
                WHEN longitude < -180 OR longitude > 180 THEN 'longitude_range' END AS reason
    FROM geo_source
) WHERE reason IS NOT NULL
