WITH texts AS (
    SELECT unnest(['height', 'total_comp', 'age']) AS variable, unnest([height, total_comp, age::VARCHAR]) AS text
    FROM salaries
), numbers AS (
    SELECT variable, try_cast(text AS DOUBLE) AS x, min(x) OVER (PARTITION BY variable) AS low,
           max(x) OVER (PARTITION BY variable) AS high
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), counts AS (
    SELECT variable, if(high > low, least(1 + floor(30 * (x - low) / (high - low)), 30), 1) AS bin, count(*) AS n
    FROM numbers
    GROUP BY 1, 2
), bins AS (
    SELECT *, unnest(range(1, 31)) AS bin FROM (SELECT DISTINCT variable, low, high FROM numbers)
)
SELECT variable, bins.bin::INTEGER AS bin, low + (bins.bin - 1) * (high - low) / 30 AS low_edge,
       low + bins.bin * (high - low) / 30 AS high_edge, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (variable, bin)
