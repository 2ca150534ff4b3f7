-- uses: route_cells, public_holidays
SELECT pickup_date, avg(avg_fare_amount) AS avg_fare_amount, sum(total_ride_count)::BIGINT AS demand,
       sum(total_trip_distance) AS total_trip_distance,
       sum(total_trip_distance) / sum(total_ride_count) AS avg_distance_per_ride,
       dayname(pickup_date) AS day_name, coalesce(holiday, 'None') AS holiday
FROM route_cells LEFT JOIN public_holidays USING (pickup_date)
GROUP BY ALL
