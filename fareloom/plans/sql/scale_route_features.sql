-- uses: route_calendar_lags, clean_weather
WITH cells AS (
    SELECT *, if(pickup_date < DATE '2024-11-01', 'train', 'test') AS split, ln(1 + total_ride_count) AS log_rides
    FROM route_calendar_lags LEFT JOIN clean_weather ON weather_date = pickup_date
), learned AS (
    SELECT coalesce(nullif(max(abs(COLUMNS('^(lag_.*|max_.*|cloud_coverage)$'))), 0), 1) AS "top_\1",
           avg(log_rides) AS centre, if(min(log_rides) < max(log_rides), stddev_pop(log_rides), 1) AS spread
    FROM cells
    WHERE split = 'train'
)
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, split,
       lag_demand / top_lag_demand AS scaled_lag_demand, lag_fare / top_lag_fare AS scaled_lag_fare,
       lag_distance / top_lag_distance AS scaled_lag_distance, max_temp / top_max_temp AS scaled_max_temp,
       max_wind_speed / top_max_wind_speed AS scaled_max_wind_speed,
       cloud_coverage / top_cloud_coverage AS scaled_cloud_coverage,
       (log_rides - centre) / spread AS label_z, if(centre IS NULL, NULL, total_ride_count::DOUBLE) AS label_restored
FROM (SELECT *, unnest(statistics) FROM (SELECT *, (SELECT learned FROM learned) AS statistics FROM cells))
