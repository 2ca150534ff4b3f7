-- uses: valid_trips
SELECT pickup_hour, pulocationid, time_of_day, band_rank,
       count(*) AS demand, avg(fare_amount) AS avg_fare, coalesce(sum(total_amount), 0) AS total_revenue
FROM valid_trips
GROUP BY ALL
