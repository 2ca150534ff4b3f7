-- uses: year_trips
WITH hourly AS (
    SELECT pickup_date, pickup_hr, time_of_day, pickup_zone, dropoff_zone,
           count(*) AS total_ride_count, avg(fare_amount) AS avg_fare_amount
    FROM year_trips
    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
    GROUP BY ALL
), yesterday AS (
    SELECT pickup_date + 1 AS pickup_date, time_of_day, pickup_zone, dropoff_zone,
           sum(total_ride_count)::BIGINT AS rides, avg(avg_fare_amount) AS fare
    FROM hourly
    GROUP BY ALL
)
SELECT pickup_date, pickup_hr, pickup_zone, dropoff_zone, total_ride_count, avg_fare_amount,
       coalesce(rides, 0) AS lag_demand, coalesce(fare, 0) AS lag_fare
FROM hourly LEFT JOIN yesterday USING (pickup_date, time_of_day, pickup_zone, dropoff_zone)
