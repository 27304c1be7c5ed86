WITH headings AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS position,
           if(column_type = 'VARCHAR', 'text', 'number') AS kind
    FROM (DESCRIBE energy_use)
), cells AS (
    SELECT column_name, position, kind, if(kind = 'number' AND cell LIKE '%nan', NULL, cell) AS present,
           CASE WHEN kind = 'number' THEN present::DOUBLE END AS x, min(x) OVER (PARTITION BY column_name) AS low
    FROM (SELECT COLUMNS(*)::VARCHAR FROM energy_use) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN headings USING (column_name)
)
SELECT column_name, position, kind, count(*) - count(present) AS n_missing, count(present) AS n_present,
       if(kind = 'number', count(DISTINCT x), count(DISTINCT present)) AS n_distinct,
       min(x) + avg(x - low) AS mean_value, stddev_samp(x - low) AS sd_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM cells
GROUP BY 1, 2, 3
