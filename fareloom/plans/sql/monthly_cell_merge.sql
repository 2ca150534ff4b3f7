-- uses: route_cells
SELECT * EXCLUDE (total_fare_amount, avg_trip_distance) FROM route_cells
