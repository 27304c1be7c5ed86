SELECT count(violations) AS n_texts, avg(contains(violations, ',')::INTEGER) AS comma_share,
       max(len(regexp_extract_all(violations, '[tT]')))::INTEGER AS max_t_count,
       count(*) FILTER (NOT regexp_matches(violations, '[tT]')) AS n_without_t
FROM inspections
