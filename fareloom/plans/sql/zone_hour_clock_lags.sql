-- uses: zone_hours
SELECT c.pickup_hour, c.pulocationid, c.demand, coalesce(h.demand, 0) AS demand_hour_ago,
       coalesce(d.demand, 0) AS demand_day_ago, coalesce(w.demand, 0) AS demand_week_ago
FROM zone_hours c
LEFT JOIN zone_hours h ON h.pulocationid = c.pulocationid AND h.pickup_hour + INTERVAL 1 HOUR = c.pickup_hour
LEFT JOIN zone_hours d ON d.pulocationid = c.pulocationid AND d.pickup_hour + INTERVAL 24 HOUR = c.pickup_hour
LEFT JOIN zone_hours w ON w.pulocationid = c.pulocationid AND w.pickup_hour + INTERVAL 168 HOUR = c.pickup_hour
