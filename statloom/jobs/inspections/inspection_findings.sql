WITH pieces AS (
    SELECT inspection_id, generate_subscripts(parts, 1)::INTEGER AS finding_no,
           regexp_replace(unnest(parts), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS piece
    FROM (SELECT inspection_id, string_split(violations, ' | ') AS parts FROM inspections)
)
SELECT inspection_id, finding_no, nullif(regexp_extract(piece, '^([0-9]{1,9})\. ', 1), '')::INTEGER AS code,
       regexp_replace(piece, '^[0-9]{1,9}\. ', '') AS finding
FROM pieces
WHERE piece <> ''
