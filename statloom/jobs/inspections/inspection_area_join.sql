WITH polygons AS (
    SELECT comarea, community, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS polygon_no
    FROM community_areas
), rings AS (
    SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons
), edges AS (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
), sides AS (
    SELECT *, (b.x - a.x) * (latitude - a.y) - (b.y - a.y) * (longitude - a.x) AS side
    FROM (SELECT DISTINCT longitude, latitude FROM inspections WHERE isfinite(longitude))
    JOIN edges ON latitude BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), windings AS (
    SELECT longitude, latitude, comarea, community, polygon_no, ring_no,
           bool_or(side = 0 AND longitude BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)) AS touches,
           count(*) FILTER (latitude < b.y AND side > 0) <> count(*) FILTER (latitude < a.y AND side < 0) AS winds
    FROM sides
    GROUP BY ALL
), placed AS (
    SELECT DISTINCT longitude, latitude, comarea, community
    FROM windings
    GROUP BY longitude, latitude, comarea, community, polygon_no
    HAVING bool_or(ring_no = 1 AND winds) AND NOT bool_or(touches OR (ring_no > 1 AND winds))
)
SELECT inspection_id, longitude, latitude, comarea, community
FROM inspections LEFT JOIN placed USING (longitude, latitude)
WHERE isfinite(longitude) AND isfinite(latitude)
