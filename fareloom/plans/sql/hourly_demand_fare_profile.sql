-- uses: hour_slots
WITH hours AS (
    SELECT pickup_hr, avg(rides) AS avg_demand, avg(fare) AS avg_fare_amount FROM hour_slots GROUP BY ALL
)
SELECT *, avg(avg_fare_amount) OVER () AS overall_mean_fare, avg_fare_amount > overall_mean_fare AS above_mean
FROM hours
