WITH numbers AS (
    SELECT block_id, try_cast(COLUMNS(* EXCLUDE (block_id)) AS DOUBLE)
    FROM housing
    WHERE regexp_full_match(COLUMNS(* EXCLUDE (block_id)), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), blocks AS (
    SELECT *, CASE WHEN households > 0 THEN total_rooms / households END AS rooms_per_household,
           CASE WHEN households > 0 THEN total_bedrooms / households END AS bedrooms_per_household
    FROM numbers
), fits AS (
    SELECT predictor, count(*) AS n, coalesce(nullif(corr(median_house_value, x), 'NaN'::DOUBLE), 0) AS r, r * r AS r2,
           nullif(regr_slope(median_house_value, x), 'NaN'::DOUBLE) AS slope,
           regr_intercept(median_house_value, x) AS intercept
    FROM blocks UNPIVOT (x FOR predictor IN (
        median_age, rooms_per_household, bedrooms_per_household, population, households, median_income, ocean_prox
    ))
    GROUP BY predictor
    HAVING n >= 5
)
SELECT *, row_number() OVER (ORDER BY r2 DESC, predictor)::INTEGER AS r2_rank FROM fits
