-- uses: clean_delivered_trips
SELECT file_name, line_no, tpep_pickup_datetime, time_of_day, pickup_zone, dropoff_zone, trip_distance, fare_amount
FROM clean_delivered_trips
