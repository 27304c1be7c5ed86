SELECT year, month, day, carrier, airlines.name AS airline_name, flight, origin, dest, airports.name AS dest_name, tz,
       dep_time, sched_dep_time, arr_time, sched_arr_time
FROM flights JOIN airlines USING (carrier) JOIN airports ON dest = code
WHERE tz = -8
