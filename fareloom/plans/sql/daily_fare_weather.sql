-- uses: route_cells, clean_weather
WITH days AS (
    SELECT pickup_date, avg(avg_fare_amount) AS daily_avg_fare_amount FROM route_cells GROUP BY ALL
)
SELECT days.*, max_temp, max_wind_speed, cloud_coverage,
       max_temp * max_temp * daily_avg_fare_amount AS temp_squared_x_fare
FROM days LEFT JOIN clean_weather ON weather_date = pickup_date
