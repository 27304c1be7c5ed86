SELECT carrier, flight, d AS dep_delay, pow(flight, if(flight % 2 = 0, 2, 3)) AS mapped_flight,
       pow(d, if(d % 2 = 0, 2, 3)) AS mapped_delay
FROM (SELECT *, if(isfinite(dep_delay), dep_delay, NULL) AS d FROM flights)
