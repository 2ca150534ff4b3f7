-- uses: zone_hours
SELECT *,
       hour(pickup_hour)::INT AS "hour", (isodow(pickup_hour) - 1)::INT AS day_of_week,
       month(pickup_hour)::INT AS "month", (isodow(pickup_hour) >= 6)::INT AS is_weekend,
       lag(demand, 1) OVER series AS demand_lag_1h,
       lag(demand, 24) OVER series AS demand_lag_24h,
       lag(demand, 168) OVER series AS demand_lag_168h
FROM zone_hours
WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
QUALIFY row_number() OVER series > 168
