-- uses: route_period_cells, route_calendar_lags
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, c.total_ride_count, avg_fare_amount,
       max_temp, max_wind_speed, cloud_coverage, holiday, lag_demand, lag_fare
FROM route_period_cells c JOIN route_calendar_lags USING (pickup_date, time_of_day, pickup_zone, dropoff_zone)
