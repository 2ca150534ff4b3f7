-- uses: hour_slots
SELECT time_of_day, band_rank, avg(rides) AS avg_demand, avg(fare) AS avg_fare_amount FROM hour_slots GROUP BY ALL
