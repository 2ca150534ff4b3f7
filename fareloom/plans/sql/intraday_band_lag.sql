-- uses: wide_cells
SELECT pickup_date, time_of_day, pickup_zone, dropoff_zone, band_rank, total_ride_count,
       lag(total_ride_count) OVER (PARTITION BY pickup_date, pickup_zone, dropoff_zone ORDER BY band_rank)
           AS lag_band_demand
FROM wide_cells
