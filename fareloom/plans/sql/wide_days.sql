-- uses: wide_cells
SELECT pickup_date, sum(total_ride_count)::BIGINT AS total_ride_count, avg(total_ride_count) AS avg_ride_count
FROM wide_cells
GROUP BY ALL
