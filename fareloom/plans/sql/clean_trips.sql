-- uses: year_trips
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_date, pickup_hr, day(pickup_date)::INT AS pickup_day,
       (isodow(pickup_date) - 1)::INT AS pickup_dow, week(pickup_date)::INT AS pickup_week,
       month(pickup_date)::INT AS pickup_month, time_of_day, pickup_zone, dropoff_zone,
       payment_type, passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM year_trips
