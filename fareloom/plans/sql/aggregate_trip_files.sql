-- uses: clean_delivered_trips, clean_weather, public_holidays
SELECT pickup_date, time_of_day, (isodow(pickup_date) - 1)::INT AS pickup_dow, pickup_hr,
       count(*) AS total_ride_count, avg(fare_amount) AS avg_fare_amount, sum(trip_distance) AS total_trip_distance,
       max_temp, max_wind_speed, cloud_coverage, coalesce(holiday, 'None') AS holiday
FROM clean_delivered_trips
LEFT JOIN public_holidays USING (pickup_date)
LEFT JOIN clean_weather ON weather_date = pickup_date
GROUP BY ALL
