-- uses: model_trips
WITH names AS (
    SELECT unnest(['trip_distance', 'trip_duration_minutes', 'fare_amount', 'total_amount', 'passenger_count'])
        AS column_name
), cells AS (
    UNPIVOT model_trips ON trip_distance, trip_duration_minutes, fare_amount, total_amount, passenger_count
    INTO NAME column_name VALUE x
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY ALL
