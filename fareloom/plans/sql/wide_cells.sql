-- uses: year_trips
SELECT pickup_date, time_of_day, pickup_zone, destination AS dropoff_zone, band_rank,
       count(*) AS total_ride_count, avg(fare_amount) AS avg_fare_amount
FROM year_trips
WHERE pickup_zone IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
