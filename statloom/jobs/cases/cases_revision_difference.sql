WITH reports AS (
    SELECT *, CASE WHEN regexp_full_match(case_date, '\d\d?/\d\d?/\d{4}')
                   THEN try_strptime(case_date, '%m/%d/%Y')::DATE
              END AS case_day
    FROM daily_cases
), numbered AS (
    SELECT * EXCLUDE (case_date, reported_at), row_number() OVER (
        ORDER BY reported_at, total NULLS FIRST, female NULLS FIRST, male NULLS FIRST, age_0_17 NULLS FIRST,
                 age_18_29 NULLS FIRST, age_30_39 NULLS FIRST, age_40_49 NULLS FIRST, age_50_59 NULLS FIRST,
                 age_60_69 NULLS FIRST, age_70_79 NULLS FIRST, age_80_plus NULLS FIRST, age_unknown NULLS FIRST
    ) AS place
    FROM reports
    WHERE case_day IS NOT NULL
), changes AS (
    SELECT name, last(cases ORDER BY place)::BIGINT - first(cases ORDER BY place) AS change
    FROM numbered UNPIVOT INCLUDE NULLS (cases FOR name IN (COLUMNS(* EXCLUDE (district_id, case_day, place))))
    GROUP BY district_id, case_day, name
)
SELECT coalesce(name, 'overall') AS column_name, count(change) AS n_pairs, count(*) FILTER (change <> 0) AS n_changed,
       coalesce(sum(change), 0)::BIGINT AS difference
FROM changes
GROUP BY ROLLUP (name)
