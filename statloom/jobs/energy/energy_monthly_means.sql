WITH readings AS (
    SELECT split_part(name, '_', 1) AS fuel, split_part(name, '_', 2)::INTEGER AS month,
           if(isfinite(reading), reading, NULL) AS x
    FROM energy_use UNPIVOT INCLUDE NULLS (reading FOR name IN (COLUMNS('^(kwh|therm)_[0-9]+$')))
)
SELECT fuel, month, lower(strftime(make_date(2001, month, 1), '%b')) || '_' || fuel AS label, count(x) AS n,
       avg(x) AS mean_use
FROM readings
GROUP BY fuel, month
