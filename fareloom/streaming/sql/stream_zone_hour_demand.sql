-- uses: zone_hours
SELECT pickup_hour, pulocationid, demand, avg_fare, total_revenue FROM zone_hours
