-- uses: demand_history
SELECT time_of_day, if(is_weekend = 1, 'Weekend', 'Weekday') AS day_type, band_rank,
       count(*) AS cell_count, avg(demand) AS avg_demand
FROM demand_history
GROUP BY ALL
