-- uses: route_cells, route_calendar_lags
WITH forecasts AS (
    SELECT unnest(['demand', 'fare']) AS target, if(pickup_date < DATE '2024-11-01', 'train', 'test') AS split,
           unnest([c.total_ride_count, avg_fare_amount]) AS actual, unnest([lag_demand, lag_fare]) AS predicted
    FROM route_cells c JOIN route_calendar_lags USING (pickup_date, time_of_day, pickup_zone, dropoff_zone)
)
SELECT target, split, count(*) AS cell_count, avg(actual - predicted) AS mean_residual,
       avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ** 2) AS mse, sqrt(mse) AS rmse,
       if(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM forecasts
GROUP BY target, split
