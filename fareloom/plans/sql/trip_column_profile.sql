-- uses: known_trips, valid_trips
WITH staged AS (
    SELECT 'raw' AS stage, * FROM known_trips UNION ALL BY NAME SELECT 'valid' AS stage, * FROM valid_trips
), names AS (
    SELECT column_name, column_type, unnest(['raw', 'valid']) AS stage FROM (DESCRIBE trips)
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
), profile AS (
    SELECT stage, column_name, count(cells.stage) AS row_count, count(cells.stage) - count(text) AS null_count,
           count(DISTINCT if(column_type = 'DOUBLE' AND text = '-0.0', '0.0', text)) AS distinct_count
    FROM names LEFT JOIN cells USING (stage, column_name)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY stage ORDER BY null_count DESC, column_name))::INT AS null_place
FROM profile
