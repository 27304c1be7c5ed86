SELECT building_type, column_name, count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan')) AS n_missing,
       count(*) - n_missing AS n_present
FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_use)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (building_type))))
GROUP BY 1, 2
