-- uses: demand_history
SELECT time_of_day, band_rank, avg(demand) AS avg_demand, avg(avg_fare) AS avg_fare_amount
FROM demand_history
GROUP BY ALL
