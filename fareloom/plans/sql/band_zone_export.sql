-- uses: demand_history
SELECT time_of_day, pulocationid, avg(demand) AS demand, avg(avg_fare) AS avg_fare,
       sum(total_revenue) AS total_revenue,
       first("hour" ORDER BY pickup_hour) AS "hour", first(day_of_week ORDER BY pickup_hour) AS day_of_week,
       first("month" ORDER BY pickup_hour) AS "month", first(is_weekend ORDER BY pickup_hour) AS is_weekend
FROM demand_history
GROUP BY ALL
