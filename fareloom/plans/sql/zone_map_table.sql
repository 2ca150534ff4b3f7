-- uses: zone_profitability
SELECT shape_id, zone_name, shape_wkb, demand, avg_fare, avg_distance, profitability
FROM zone_shapes LEFT JOIN zone_profitability ON pickup_zone = zone_name
WHERE borough = 'Manhattan'
