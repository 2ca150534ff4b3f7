-- uses: plausible_trips
-- The two slopes by Cramer's rule, which needs distance and duration to be independent.
WITH moments AS (
    SELECT avg(trip_distance) AS mean_x, avg(trip_duration_minutes) AS mean_z, avg(fare_amount) AS mean_y,
           var_pop(trip_distance) AS xx, var_pop(trip_duration_minutes) AS zz,
           covar_pop(trip_distance, trip_duration_minutes) AS xz,
           covar_pop(trip_distance, fare_amount) AS xy, covar_pop(trip_duration_minutes, fare_amount) AS zy
    FROM plausible_trips
    WHERE split = 'train'
), arriving AS (
    SELECT *, (SELECT moments FROM moments) AS fit FROM plausible_trips WHERE split = 'test'
), scored AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, fare_amount,
           mean_y + ((xy * zz - zy * xz) * (trip_distance - mean_x)
                     + (zy * xx - xy * xz) * (trip_duration_minutes - mean_z)) / (xx * zz - xz * xz) AS predicted
    FROM (SELECT *, unnest(fit) FROM arriving)
)
SELECT pickup_date, count(*) AS trip_count, avg(fare_amount) AS avg_fare, avg(predicted) AS avg_predicted_fare,
       avg(abs(fare_amount - predicted)) AS mae, sqrt(avg((fare_amount - predicted) ** 2)) AS rmse
FROM scored
GROUP BY ALL
