-- The time band of each hour of the day.
SELECT unnest(range(first_hour, next_hour))::INT AS pickup_hr, time_of_day, band_rank
FROM (
    VALUES (0, 6, 'Late Night', 0), (6, 10, 'Morning Rush', 1), (10, 16, 'Midday', 2),
           (16, 20, 'Evening Rush', 3), (20, 24, 'Evening', 4)
) AS bands(first_hour, next_hour, time_of_day, band_rank)
