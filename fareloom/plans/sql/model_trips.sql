-- uses: plausible_trips
SELECT tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, total_amount, trip_distance,
       trip_duration_minutes, pickup_hour, pickup_dayofweek, pickup_month, is_weekend, time_of_day_code,
       coalesce(passenger_count, (SELECT median(passenger_count) FROM plausible_trips)) AS passenger_count
FROM plausible_trips
