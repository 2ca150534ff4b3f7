-- uses: route_rankings
SELECT place, pickup_zone, dropoff_zone, demand FROM route_rankings WHERE ranking = 'demand'
