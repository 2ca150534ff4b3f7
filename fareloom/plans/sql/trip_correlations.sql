-- uses: featured_trips
WITH names AS (
    SELECT unnest(['trip_distance', 'passenger_count', 'pickup_hour', 'pickup_dayofweek', 'pickup_month',
                   'trip_duration_minutes', 'fare_amount', 'total_amount']) AS name,
           unnest(range(1, 9)) AS n
), vectors AS (
    SELECT [trip_distance, passenger_count, pickup_hour, pickup_dayofweek, pickup_month,
            trip_duration_minutes, fare_amount, total_amount] AS v
    FROM featured_trips
    UNION ALL SELECT NULL
), pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b,
           if(v[b.n] IS NULL, NULL, v[a.n]) AS x, if(v[a.n] IS NULL, NULL, v[b.n]) AS y
    FROM vectors, names a, names b
)
SELECT variable_a, variable_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY ALL
