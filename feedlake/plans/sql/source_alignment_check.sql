WITH ids AS (
    SELECT index AS id, 1 AS b FROM pin_source UNION ALL
    SELECT ind, 2 FROM geo_source UNION ALL
    SELECT ind, 4 FROM user_source
), agg AS (SELECT id, bit_or(b) AS bits FROM ids GROUP BY id)
SELECT id, (bits & 1) <> 0 AS in_pin, (bits & 2) <> 0 AS in_geo, (bits & 4) <> 0 AS in_user FROM agg WHERE bits <> 7
