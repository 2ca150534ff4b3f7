-- uses: route_period_cells
WITH days AS (
    SELECT pickup_date, sum(total_ride_count)::BIGINT AS total_ride_count, dayname(pickup_date) AS day_name,
           holiday, max_temp, max_wind_speed, cloud_coverage
    FROM route_period_cells
    GROUP BY ALL
)
SELECT *,
       (exp(cloud_coverage) - min(exp(cloud_coverage)) OVER ())
       / coalesce(nullif(max(exp(cloud_coverage)) OVER () - min(exp(cloud_coverage)) OVER (), 0), 1)
           AS scaled_exp_cloud_cover
FROM days
