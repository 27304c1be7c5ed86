SELECT carrier, max(dep_delay - arr_delay) FILTER (isfinite(dep_delay) AND isfinite(arr_delay)) AS minutes
FROM flights
GROUP BY carrier
