SELECT * FROM (SELECT row_number() OVER (ORDER BY index) - 1 AS position, * FROM pin_source) WHERE position BETWEEN 0 AND 0
