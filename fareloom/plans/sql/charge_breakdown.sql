-- uses: year_trips
SELECT month(pickup_date)::INT AS pickup_month, vendorid, ratecodeid, payment_type, measure,
       count(*) AS rides, coalesce(sum(amount), 0) AS total, avg(amount) AS mean
FROM year_trips
UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, airport_fee
))
GROUP BY ALL
