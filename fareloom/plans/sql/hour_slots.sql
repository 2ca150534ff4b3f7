-- uses: year_trips
SELECT pickup_date, pickup_hr, time_of_day, band_rank, count(*) AS rides, avg(fare_amount) AS fare
FROM year_trips
GROUP BY ALL
