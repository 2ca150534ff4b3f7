-- uses: route_cells, clean_weather, public_holidays
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, month(pickup_date)::INT AS pickup_month,
       week(pickup_date)::INT AS pickup_week, (isodow(pickup_date) - 1)::INT AS pickup_dow,
       total_ride_count, avg_fare_amount, total_trip_distance, avg_trip_distance,
       max_temp, max_wind_speed, cloud_coverage, coalesce(holiday, 'None') AS holiday
FROM route_cells
LEFT JOIN public_holidays USING (pickup_date)
LEFT JOIN clean_weather ON weather_date = pickup_date
