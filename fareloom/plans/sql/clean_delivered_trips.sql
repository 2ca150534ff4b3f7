-- uses: ingest_trip_files, hour_bands
SELECT t.*, b.*, t.tpep_pickup_datetime::DATE AS pickup_date, nullif(p.zone_name, 'N/A') AS pickup_zone,
       CASE WHEN d.borough = 'Manhattan' OR d.zone_name LIKE '%Airport' THEN nullif(d.zone_name, 'N/A')
            ELSE 'Outside Manhattan' END AS dropoff_zone
FROM ingest_trip_files t
JOIN zones p ON p.locationid = t.pulocationid AND p.borough = 'Manhattan'
LEFT JOIN zones d ON d.locationid = t.dolocationid
JOIN hour_bands b ON b.pickup_hr = hour(t.tpep_pickup_datetime)
WHERE t.fare_amount > 0 AND t.trip_distance > 0 AND t.tpep_pickup_datetime < t.tpep_dropoff_datetime
  AND year(t.tpep_pickup_datetime) = 2024
