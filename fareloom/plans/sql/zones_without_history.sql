-- uses: valid_trips
SELECT locationid, nullif(zone_name, 'N/A') AS zone_name, count(pickup_hour) AS trip_count,
       count(DISTINCT pickup_hour) AS observed_hours
FROM zones LEFT JOIN valid_trips ON pulocationid = locationid
WHERE borough = 'Manhattan'
GROUP BY ALL
HAVING observed_hours <= 168
