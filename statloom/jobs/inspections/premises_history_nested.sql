SELECT license_id,
       list(struct_pack(inspection_id, inspection_type, results) ORDER BY inspection_id) AS history, count(*) AS n,
       count(*) FILTER (results = 'Fail') / count(*) AS fail_share,
       list(results ORDER BY inspection_id)[2] AS second_result, last(results ORDER BY inspection_id) AS last_result,
       list(inspection_id ORDER BY inspection_id)[1:3] AS first_ids
FROM inspections
WHERE license_id IS NOT NULL
GROUP BY license_id
