-- uses: zone_hour_fare_features
SELECT (row_number() OVER (ORDER BY avg(demand) DESC, pulocationid))::INT AS place, pulocationid,
       nullif(zones.zone_name, 'N/A') AS zone_name, avg(demand) AS avg_demand, avg(avg_fare) AS avg_fare
FROM zone_hour_fare_features JOIN zones ON locationid = pulocationid
GROUP BY pulocationid, zones.zone_name
QUALIFY place <= 15
