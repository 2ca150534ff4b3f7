-- uses: daily_variables
WITH names AS (
    SELECT unnest(['total_ride_count', 'max_temp', 'max_wind_speed', 'cloud_coverage']) AS name
), pairs AS (
    SELECT a.measure AS variable_a, b.measure AS variable_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM daily_variables a JOIN daily_variables b USING (pickup_date)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
    GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS pair_count, correlation
FROM (SELECT a.name AS variable_a, b.name AS variable_b FROM names a, names b)
LEFT JOIN pairs USING (variable_a, variable_b)
