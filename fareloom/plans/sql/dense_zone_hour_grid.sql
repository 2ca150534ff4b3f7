-- uses: year_trips
WITH named AS (
    SELECT * FROM year_trips WHERE pickup_zone IS NOT NULL
), zone_days AS (
    SELECT pickup_zone, DATE '2024-01-01' + unnest(range(366))::INT AS pickup_date
    FROM (SELECT DISTINCT pickup_zone FROM named)
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT pickup_hr) FROM named)) AS pickup_hr FROM zone_days
)
SELECT pickup_date, pickup_hr, pickup_zone, month(pickup_date)::INT AS pickup_month,
       week(pickup_date)::INT AS pickup_week, (isodow(pickup_date) - 1)::INT AS pickup_dow,
       count(fare_amount) AS total_ride_count, coalesce(avg(fare_amount), 0) AS avg_fare_amount,
       coalesce(sum(trip_distance), 0) AS total_trip_distance
FROM grid LEFT JOIN named USING (pickup_date, pickup_hr, pickup_zone)
GROUP BY ALL
