-- uses: route_cells
WITH months AS (
    SELECT month(pickup_date)::INT AS pickup_month, strftime(pickup_date, '%b') AS month_name,
           avg(avg_fare_amount) AS avg_fare_amount, avg(total_ride_count) AS avg_demand
    FROM route_cells
    GROUP BY ALL
)
SELECT *, avg(avg_fare_amount) OVER () AS overall_mean_fare, avg_fare_amount > overall_mean_fare AS above_mean
FROM months
