WITH ranked AS (
    SELECT year, month, day, carrier, flight, dest, if(isfinite(arr_delay), arr_delay, NULL) AS delay,
           row_number() OVER (ORDER BY delay DESC NULLS LAST, year, month, day, carrier, flight, dest) AS position
    FROM flights
)
SELECT position, row_number() OVER (PARTITION BY dest ORDER BY position) AS dest_position,
       year, month, day, carrier, flight, dest, delay AS arr_delay
FROM ranked
