WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), means AS (
    SELECT a.vec_id, a.label = b.label AS is_own, avg(list_distance(a.vector, b.vector)) AS distance
    FROM vectors AS a JOIN vectors AS b ON a.vec_id <> b.vec_id
    GROUP BY a.vec_id, a.label, b.label
)
SELECT vec_id, label, min(distance) FILTER (is_own) AS own_distance,
       min(distance) FILTER (NOT is_own) AS other_distance,
       CASE WHEN other_distance IS NOT NULL
            THEN coalesce((other_distance - own_distance) / nullif(greatest(other_distance, own_distance), 0), 0)
       END AS silhouette
FROM vectors LEFT JOIN means USING (vec_id)
GROUP BY vec_id, label
