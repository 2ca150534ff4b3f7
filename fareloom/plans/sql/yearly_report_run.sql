-- uses: daily_demand_weather, daily_fare_distance, daily_fare_weather, hourly_demand_fare_profile
-- uses: band_profile, demand_heatmap, fare_by_month, fare_by_weekday
-- uses: route_profitability, route_rankings, zone_map_table, top_zones_by_cell_demand
SELECT 'daily_demand_weather' AS report, count(*) AS row_count FROM daily_demand_weather
UNION ALL SELECT 'daily_fare_distance', count(*) FROM daily_fare_distance
UNION ALL SELECT 'daily_fare_weather', count(*) FROM daily_fare_weather
UNION ALL SELECT 'hourly_demand_fare_profile', count(*) FROM hourly_demand_fare_profile
UNION ALL SELECT 'band_profile', count(*) FROM band_profile
UNION ALL SELECT 'demand_heatmap', count(*) FROM demand_heatmap
UNION ALL SELECT 'fare_by_month', count(*) FROM fare_by_month
UNION ALL SELECT 'fare_by_weekday', count(*) FROM fare_by_weekday
UNION ALL SELECT 'route_profitability', count(*) FROM route_profitability
UNION ALL SELECT 'route_rankings', count(*) FROM route_rankings
UNION ALL SELECT 'zone_map_table', count(*) FROM zone_map_table
UNION ALL SELECT 'top_zones_by_cell_demand', count(*) FROM top_zones_by_cell_demand
