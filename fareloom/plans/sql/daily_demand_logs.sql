-- uses: wide_days, clean_weather
SELECT wide_days.*, max_temp, precip, gust_speed, ln(total_ride_count) AS log_ride_count,
       ln(if(precip > 0, precip, NULL)) AS log_precip, ln(if(gust_speed > 0, gust_speed, NULL)) AS log_gust
FROM wide_days LEFT JOIN clean_weather ON weather_date = pickup_date
