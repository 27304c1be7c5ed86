WITH answers AS (
    SELECT unnest(['company', 'title', 'location', 'gender', 'race', 'education', 'zodiac']) AS question,
           unnest([company, title, location, gender, race, education, zodiac::VARCHAR]) AS answer
    FROM salaries
), counts AS (
    SELECT question, answer, CASE WHEN question = 'zodiac' THEN answer::INTEGER END AS number, count(*) AS n
    FROM answers
    GROUP BY 1, 2
)
SELECT question, first(answer ORDER BY n DESC, number, answer) FILTER (answer IS NOT NULL) AS top_answer,
       coalesce(max(n) FILTER (answer IS NOT NULL), 0) AS top_count,
       coalesce(max(n) FILTER (answer IS NULL), 0) AS n_missing, count(*) AS n_distinct
FROM counts
GROUP BY question
