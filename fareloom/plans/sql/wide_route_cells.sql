-- uses: wide_cells, clean_weather, dated_holidays
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, pickup_zone || ' to ' || dropoff_zone AS route,
       total_ride_count, avg_fare_amount,
       lag(total_ride_count, 1, 0) OVER (PARTITION BY pickup_zone, dropoff_zone, time_of_day ORDER BY pickup_date)
           AS lag_demand,
       max_temp AS temp_high, precip, snow, max_wind_speed, cloud_coverage,
       fog, low_vis, thunder, hail, freezing_rain, haze, coalesce(holiday, 'None') AS holiday
FROM wide_cells
LEFT JOIN dated_holidays USING (pickup_date)
LEFT JOIN clean_weather ON weather_date = pickup_date
