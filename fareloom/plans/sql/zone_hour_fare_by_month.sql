-- uses: zone_hour_fare_features
WITH months AS (
    SELECT month(pickup_hour)::INT AS pickup_month, strftime(pickup_hour, '%b') AS month_name,
           avg(avg_fare) AS avg_fare_amount, avg(demand) AS avg_demand
    FROM zone_hour_fare_features
    GROUP BY ALL
)
SELECT *, avg(avg_fare_amount) OVER () AS overall_mean_fare, avg_fare_amount > overall_mean_fare AS above_mean
FROM months
