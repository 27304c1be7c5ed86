WITH arrivals AS (
    SELECT year, month, day, carrier, flight, dest, if(isfinite(arr_delay), arr_delay, NULL) AS arr_delay FROM flights
)
SELECT row_number() OVER (ORDER BY arr_delay DESC NULLS LAST, year, month, day, carrier, flight, dest) AS position, *
FROM arrivals
QUALIFY position <= 100
