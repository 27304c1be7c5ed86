SELECT count(*) AS n_flights, count(code) AS n_to_zone, count(*) - count(code) AS n_elsewhere
FROM flights LEFT JOIN (SELECT code FROM airports WHERE tz = -8) ON dest = code
