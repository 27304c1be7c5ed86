SELECT tailnum, (SELECT count(*) FROM flights WHERE flights.tailnum = planes.tailnum) AS n_flights,
       year, manufacturer, model, seats
FROM planes
WHERE seats >= 200
