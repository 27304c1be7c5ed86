WITH texts AS (
    SELECT inspection_id, row_number() OVER () AS record, regexp_extract_all(violations, '\pL+') AS words
    FROM inspections
), words AS (
    SELECT inspection_id, record, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
)
SELECT inspection_id, word, count(*)::INTEGER AS n, min(place)::INTEGER AS first_position
FROM words
GROUP BY inspection_id, record, word
