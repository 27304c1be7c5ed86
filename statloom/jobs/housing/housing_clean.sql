WITH numbers AS (
    SELECT block_id, try_cast(COLUMNS(* EXCLUDE (block_id)) AS DOUBLE)
    FROM housing
    WHERE regexp_full_match(COLUMNS(* EXCLUDE (block_id)), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
), blocks AS (
    SELECT *, CASE WHEN households > 0 THEN total_rooms / households END AS rooms_per_household,
           CASE WHEN households > 0 THEN total_bedrooms / households END AS bedrooms_per_household
    FROM numbers
)
SELECT * FROM blocks
