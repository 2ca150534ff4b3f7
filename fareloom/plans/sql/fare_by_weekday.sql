-- uses: route_cells
WITH days AS (
    SELECT (isodow(pickup_date) - 1)::INT AS pickup_dow, dayname(pickup_date) AS day_name,
           avg(avg_fare_amount) AS avg_fare_amount, avg(total_ride_count) AS avg_demand
    FROM route_cells
    GROUP BY ALL
)
SELECT *, avg(avg_fare_amount) OVER () AS overall_mean_fare, avg_fare_amount > overall_mean_fare AS above_mean
FROM days
