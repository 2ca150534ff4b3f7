-- uses: plausible_trips
WITH zone_hours AS (
    SELECT pulocationid, pickup_hour, avg(trip_distance) AS distance, count(*)::DOUBLE AS rides
    FROM plausible_trips
    WHERE split = 'train'
    GROUP BY ALL
), day_parts AS (
    SELECT time_of_day_code, avg(fare_amount) AS fare FROM plausible_trips WHERE split = 'train' GROUP BY ALL
), matched AS (
    SELECT * FROM plausible_trips
    LEFT JOIN zone_hours USING (pulocationid, pickup_hour)
    LEFT JOIN day_parts USING (time_of_day_code)
)
SELECT tpep_pickup_datetime, pulocationid, split,
       coalesce(distance, (SELECT median(distance) FROM matched WHERE split = 'train')) AS avg_distance_zone,
       coalesce(rides, (SELECT median(rides) FROM matched WHERE split = 'train')) AS trip_count_zone,
       coalesce(fare, (SELECT median(fare) FROM matched WHERE split = 'train')) AS avg_fare_time_train
FROM matched
