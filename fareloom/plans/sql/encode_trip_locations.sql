-- uses: plausible_trips
WITH pickups AS (
    SELECT pulocationid AS id, count(*) AS n, row_number() OVER (ORDER BY pulocationid) - 1 AS slot
    FROM plausible_trips
    WHERE split = 'train' AND pulocationid IS NOT NULL
    GROUP BY pulocationid
), dropoffs AS (
    SELECT dolocationid AS id, count(*) AS n, row_number() OVER (ORDER BY dolocationid) - 1 AS slot
    FROM plausible_trips
    WHERE split = 'train' AND dolocationid IS NOT NULL
    GROUP BY dolocationid
), filled AS (
    SELECT *, coalesce(pulocationid, (SELECT id FROM pickups ORDER BY n DESC, id LIMIT 1)) AS origin,
           coalesce(dolocationid, (SELECT id FROM dropoffs ORDER BY n DESC, id LIMIT 1)) AS destination
    FROM plausible_trips
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, split, pickups.slot::INT AS pickup_slot,
       (dropoffs.slot + (SELECT count(*) FROM pickups))::INT AS dropoff_slot,
       ((SELECT count(*) FROM pickups) + (SELECT count(*) FROM dropoffs))::INT AS width
FROM filled LEFT JOIN pickups ON pickups.id = origin LEFT JOIN dropoffs ON dropoffs.id = destination
