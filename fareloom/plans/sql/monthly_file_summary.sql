-- uses: known_trips
SELECT file_month, count(*) AS row_count, min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup, count(DISTINCT pulocationid) AS zone_count,
       avg(fare_amount) AS avg_fare
FROM known_trips
GROUP BY ALL
