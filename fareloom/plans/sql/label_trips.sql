-- uses: year_trips, payment_labels
SELECT tpep_pickup_datetime, pickup_date, fare_amount, pickup_zone, destination AS dropoff_zone,
       coalesce(pickup_zone, 'nan') || ' to ' || coalesce(destination, 'nan') AS route,
       coalesce(pickup_service_zone, 'nan') || ' to ' || coalesce(dropoff_service_zone, 'nan') AS service_route,
       coalesce(destination LIKE '%Airport', false) AS is_airport, vendor_name, rate_name, payment_label,
       CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS stored_and_forwarded
FROM year_trips
LEFT JOIN providers USING (vendorid)
LEFT JOIN rate_codes USING (ratecodeid)
LEFT JOIN payment_labels USING (payment_type)
