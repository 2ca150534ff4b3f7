-- uses: year_trips
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone,
       count(*) AS total_ride_count, avg(fare_amount) AS avg_fare_amount, sum(fare_amount) AS total_fare_amount,
       sum(trip_distance) AS total_trip_distance, avg(trip_distance) AS avg_trip_distance,
       min(file_month) AS first_file_month, max(file_month) AS last_file_month
FROM year_trips
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY ALL
