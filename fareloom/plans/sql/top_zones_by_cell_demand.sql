-- uses: route_cells
WITH leaders AS (
    SELECT pickup_zone, avg(total_ride_count) AS avg_demand, avg(avg_fare_amount) AS avg_fare_amount
    FROM route_cells
    GROUP BY ALL
    ORDER BY avg_demand DESC, pickup_zone
    LIMIT 15
)
SELECT (row_number() OVER (ORDER BY avg_demand DESC, pickup_zone))::INT AS place, *,
       avg(avg_fare_amount) OVER () AS top_mean_fare, avg_fare_amount > top_mean_fare AS above_mean
FROM leaders
