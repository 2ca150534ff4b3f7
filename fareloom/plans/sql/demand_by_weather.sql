-- uses: wide_days, clean_weather
WITH levels AS (
    SELECT total_ride_count,
           unnest(['freezing_rain', 'thunder', 'low_vis', 'cloud_coverage', 'reported_wind']) AS factor,
           unnest([freezing_rain::DOUBLE, thunder::DOUBLE, low_vis::DOUBLE, cloud_coverage, reported_wind])
               AS factor_value
    FROM wide_days JOIN clean_weather ON weather_date = pickup_date
)
SELECT factor, factor_value, count(*) AS day_count, avg(total_ride_count) AS avg_daily_rides
FROM levels
WHERE factor_value IS NOT NULL
GROUP BY ALL
