-- uses: route_period_cells, route_calendar_lags
WITH cells AS (
    SELECT c.*, lag_demand, if(pickup_date < DATE '2024-11-01', 'train', 'test') AS split
    FROM route_period_cells c JOIN route_calendar_lags USING (pickup_date, time_of_day, pickup_zone, dropoff_zone)
), pickups AS (
    SELECT pickup_zone, row_number() OVER (ORDER BY pickup_zone) - 1 AS code
    FROM (SELECT DISTINCT pickup_zone FROM cells WHERE split = 'train')
), dropoffs AS (
    SELECT dropoff_zone, row_number() OVER (ORDER BY dropoff_zone) - 1 AS code
    FROM (SELECT DISTINCT dropoff_zone FROM cells WHERE split = 'train')
)
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, split, total_ride_count AS label,
       (pickup_dow = 0)::INT AS dow_0, (pickup_dow = 1)::INT AS dow_1, (pickup_dow = 2)::INT AS dow_2,
       (pickup_dow = 3)::INT AS dow_3, (pickup_dow = 4)::INT AS dow_4, (pickup_dow = 5)::INT AS dow_5,
       (pickup_dow = 6)::INT AS dow_6,
       (time_of_day = 'Evening')::INT AS band_evening, (time_of_day = 'Evening Rush')::INT AS band_evening_rush,
       (time_of_day = 'Late Night')::INT AS band_late_night, (time_of_day = 'Midday')::INT AS band_midday,
       (time_of_day = 'Morning Rush')::INT AS band_morning_rush,
       coalesce(pickups.code, -1)::INT AS pickup_code, coalesce(dropoffs.code, -1)::INT AS dropoff_code,
       pickup_month, max_temp, max_wind_speed, cloud_coverage, (holiday <> 'None')::INT AS is_holiday, lag_demand
FROM cells LEFT JOIN pickups USING (pickup_zone) LEFT JOIN dropoffs USING (dropoff_zone)
