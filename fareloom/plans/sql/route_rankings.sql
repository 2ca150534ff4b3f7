-- uses: route_profitability
WITH entries AS (
    SELECT 'demand' AS ranking, demand::DOUBLE AS score, * FROM route_profitability
    UNION ALL SELECT 'avg_fare', avg_fare, * FROM route_profitability WHERE demand >= 1000
    UNION ALL SELECT 'profitability', profitability, * FROM route_profitability WHERE demand >= 1000
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY score DESC, pickup_zone, dropoff_zone))::INT AS place,
       pickup_zone, dropoff_zone, demand, avg_fare, avg_distance, profitability
FROM entries
QUALIFY place <= 20
