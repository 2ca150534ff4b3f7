-- uses: route_cells
SELECT c.pickup_date, c.time_of_day, c.pickup_zone, c.dropoff_zone, c.total_ride_count,
       coalesce(y.total_ride_count, 0) AS lag_demand, coalesce(y.avg_fare_amount, 0) AS lag_fare,
       coalesce(y.avg_trip_distance, 0) AS lag_distance
FROM route_cells c
LEFT JOIN route_cells y
       ON y.pickup_date + 1 = c.pickup_date AND y.time_of_day = c.time_of_day
      AND y.pickup_zone = c.pickup_zone AND y.dropoff_zone = c.dropoff_zone
