-- uses: route_cells
SELECT pickup_zone, dropoff_zone, pickup_zone || ' to ' || dropoff_zone AS route,
       replace(route, ' ', chr(10)) AS route_short_name,
       sum(total_ride_count)::BIGINT AS demand, avg(avg_fare_amount) AS avg_fare,
       avg(total_trip_distance) AS avg_distance, avg_fare / avg_distance AS profitability,
       sum(total_fare_amount) / sum(total_trip_distance) AS fare_per_mile
FROM route_cells
GROUP BY pickup_zone, dropoff_zone
