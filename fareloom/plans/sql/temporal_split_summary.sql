-- uses: demand_history
SELECT if(pickup_hour < TIMESTAMP '2024-11-01', 'train', 'test') AS split, count(*) AS cell_count,
       count(DISTINCT pulocationid) AS zone_count, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       avg(demand) AS avg_demand
FROM demand_history
GROUP BY ALL
