-- uses: valid_trips
SELECT 'fare_amount' AS column_name, min(fare_amount) AS min_value,
       count(*) FILTER (fare_amount < 0) AS negative_count, count(*) - count(fare_amount) AS null_count
FROM valid_trips
UNION ALL
SELECT 'tip_amount', min(tip_amount), count(*) FILTER (tip_amount < 0), count(*) - count(tip_amount)
FROM valid_trips
UNION ALL
SELECT 'total_amount', min(total_amount), count(*) FILTER (total_amount < 0), count(*) - count(total_amount)
FROM valid_trips
