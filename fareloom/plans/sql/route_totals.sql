-- uses: year_trips
WITH routes AS (
    SELECT coalesce(pickup_zone, 'nan') || ' to ' || coalesce(destination, 'nan') AS route,
           count(*) AS total_rides, sum(fare_amount) AS total_fares,
           coalesce(sum(total_amount), 0) AS total_revenue,
           coalesce(sum(passenger_count), 0) AS total_passenger_count, sum(trip_distance) AS total_trip_distance
    FROM year_trips
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_rides DESC, route) <= 40 AS in_top_40 FROM routes
