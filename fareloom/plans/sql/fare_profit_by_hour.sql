-- uses: zone_hour_fare_features
SELECT hour(pickup_hour)::INT AS pickup_hr, avg(demand) AS avg_demand, avg(avg_fare) AS avg_fare,
       avg(avg_tips) AS avg_tips, avg(avg_profit) AS avg_profit
FROM zone_hour_fare_features
GROUP BY ALL
