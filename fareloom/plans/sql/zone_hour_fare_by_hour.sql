-- uses: fare_profit_by_hour
SELECT pickup_hr, avg_demand, avg_fare AS avg_fare_amount, avg(avg_fare) OVER () AS overall_mean_fare,
       avg_fare > overall_mean_fare AS above_mean
FROM fare_profit_by_hour
