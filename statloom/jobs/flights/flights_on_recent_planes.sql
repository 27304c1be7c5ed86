SELECT flights.year AS year_x, month, day, try(make_date(flights.year, month, 1)) AS month_start, carrier, flight,
       tailnum, origin, dest, planes.year AS year_y, manufacturer, seats
FROM flights JOIN planes USING (tailnum)
WHERE month IN (3, 5, 9) AND planes.year BETWEEN 2000 AND 2010
