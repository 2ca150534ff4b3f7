-- uses: known_trips
WITH judged AS (
    SELECT file_month, CASE
        WHEN (fare_amount > 0) IS NOT TRUE THEN 'fare'
        WHEN (trip_distance > 0) IS NOT TRUE THEN 'distance'
        WHEN (tpep_pickup_datetime < tpep_dropoff_datetime) IS NOT TRUE THEN 'time'
        WHEN borough IS DISTINCT FROM 'Manhattan' THEN 'borough'
        WHEN year(tpep_pickup_datetime) <> 2024 THEN 'year'
        ELSE 'kept' END AS outcome
    FROM known_trips LEFT JOIN zones ON locationid = pulocationid
)
SELECT file_month, outcome, count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share
FROM judged
GROUP BY file_month, outcome
