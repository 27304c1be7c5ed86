WITH f AS (SELECT tailnum, true AS has_flight FROM flights),
     p AS (SELECT tailnum, true AS has_plane FROM planes WHERE seats >= 200),
     joined AS (
         SELECT 'inner' AS join_type, has_flight, has_plane FROM f JOIN p USING (tailnum)
         UNION ALL SELECT 'left', has_flight, has_plane FROM f LEFT JOIN p USING (tailnum)
         UNION ALL SELECT 'right', has_flight, has_plane FROM f RIGHT JOIN p USING (tailnum)
         UNION ALL SELECT 'full', has_flight, has_plane FROM f FULL JOIN p USING (tailnum)
     )
SELECT join_type, count(coalesce(has_flight, has_plane)) AS n_rows,
       count(*) FILTER (has_flight AND has_plane) AS n_matched,
       count(*) FILTER (has_flight AND has_plane IS NULL) AS n_flight_only,
       count(*) FILTER (has_plane AND has_flight IS NULL) AS n_plane_only
FROM (SELECT unnest(['inner', 'left', 'right', 'full']) AS join_type) LEFT JOIN joined USING (join_type)
GROUP BY join_type
