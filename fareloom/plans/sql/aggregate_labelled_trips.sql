-- uses: label_trips, clean_weather, dated_holidays
WITH grouped AS (
    SELECT pickup_date,
           CASE WHEN hour(tpep_pickup_datetime) < 6 THEN 'Late Night'
                WHEN hour(tpep_pickup_datetime) < 10 THEN 'Morning Rush'
                WHEN hour(tpep_pickup_datetime) < 16 THEN 'Midday'
                WHEN hour(tpep_pickup_datetime) < 20 THEN 'Evening Rush'
                ELSE 'Evening' END AS time_of_day,
           route, service_route, vendor_name, rate_name, count(*) AS total_ride_count, avg(fare_amount) AS avg_fare_amount
    FROM label_trips
    WHERE vendor_name IS NOT NULL AND rate_name IS NOT NULL
    GROUP BY ALL
), lags AS (
    SELECT pickup_date, time_of_day, route,
           (lag(sum(total_ride_count), 1, 0) OVER (PARTITION BY route, time_of_day ORDER BY pickup_date))::BIGINT AS lag_demand
    FROM grouped
    GROUP BY pickup_date, time_of_day, route
)
SELECT grouped.*, lag_demand, max_temp AS temp_high, precip, snow, max_wind_speed, cloud_coverage,
       fog, low_vis, thunder, hail, freezing_rain, haze, coalesce(holiday, 'None') AS holiday
FROM grouped
JOIN lags USING (pickup_date, time_of_day, route)
LEFT JOIN dated_holidays USING (pickup_date)
LEFT JOIN clean_weather ON weather_date = pickup_date
