-- uses: wide_days, clean_weather
SELECT pickup_date, unnest(['total_ride_count', 'max_temp', 'max_wind_speed', 'cloud_coverage']) AS measure,
       unnest([total_ride_count::DOUBLE, max_temp, max_wind_speed, cloud_coverage]) AS x
FROM wide_days LEFT JOIN clean_weather ON weather_date = pickup_date
