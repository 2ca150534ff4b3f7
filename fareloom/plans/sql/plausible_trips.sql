-- uses: featured_trips
SELECT *,
       CASE WHEN pickup_hour BETWEEN 5 AND 11 THEN 0 WHEN pickup_hour BETWEEN 12 AND 16 THEN 1
            WHEN pickup_hour BETWEEN 17 AND 20 THEN 2 ELSE 3 END AS time_of_day_code,
       if(tpep_pickup_datetime < TIMESTAMP '2024-11-01', 'train', 'test') AS split
FROM featured_trips
WHERE trip_distance > 0 AND trip_distance < 100 AND trip_duration_minutes > 0 AND trip_duration_minutes < 300
  AND fare_amount > 0 AND fare_amount < 500 AND total_amount > 0 AND total_amount < 500
