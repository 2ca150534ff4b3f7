-- uses: known_trips
SELECT *,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS trip_duration_minutes,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       (isodow(tpep_pickup_datetime) - 1)::INT AS pickup_dayofweek,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       (isodow(tpep_pickup_datetime) >= 6)::INT AS is_weekend
FROM known_trips
