SELECT inspection_id, length(violations)::INTEGER AS n_chars, contains(violations, ',') AS has_comma,
       contains(violations, 'and') AS has_and, len(regexp_extract_all(violations, '[tT]'))::INTEGER AS t_count,
       regexp_extract_all(violations, '[0-9]+') AS numbers,
       nullif(regexp_extract(business_name, '[\p{L}\p{M}\p{Nd}_]+'), '') AS first_word
FROM inspections
