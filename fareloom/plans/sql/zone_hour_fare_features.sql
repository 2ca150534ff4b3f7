-- uses: paid_trips
WITH hours AS (
    SELECT pickup_hour, pulocationid, count(*) AS demand, avg(fare_amount) AS avg_fare,
           avg(tip_amount) AS avg_tips, avg(fare_amount + tip_amount) AS avg_profit
    FROM paid_trips
    GROUP BY ALL
)
SELECT *,
       lag(demand, 1) OVER series AS demand_lag_1h,
       lag(demand, 24) OVER series AS demand_lag_24h,
       lag(demand, 168) OVER series AS demand_lag_168h,
       lag(avg_fare, 1) OVER series AS avg_fare_lag_1h,
       lag(avg_fare, 24) OVER series AS avg_fare_lag_24h
FROM hours
WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
QUALIFY row_number() OVER series > 168
