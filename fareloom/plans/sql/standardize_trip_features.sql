-- uses: plausible_trips
WITH filled AS (
    SELECT tpep_pickup_datetime, split, trip_distance, trip_duration_minutes, pickup_hour, pickup_dayofweek,
           pickup_month, is_weekend, time_of_day_code,
           coalesce(passenger_count, (SELECT median(passenger_count) FROM plausible_trips WHERE split = 'train'))
               AS passenger_count
    FROM plausible_trips
), features AS (
    SELECT tpep_pickup_datetime, split, COLUMNS(* EXCLUDE (tpep_pickup_datetime, split))::DOUBLE AS "z_\0" FROM filled
)
SELECT tpep_pickup_datetime, split,
       (COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) FILTER (split = 'train') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('^z_.*')) FILTER (split = 'train') OVER (), 0), 1) AS "\0"
FROM features
