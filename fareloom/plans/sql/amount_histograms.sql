-- uses: plausible_trips
WITH cells AS (
    UNPIVOT plausible_trips ON fare_amount, total_amount INTO NAME measure VALUE x
), ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM cells
    GROUP BY ALL
), counts AS (
    SELECT measure, least(floor((x - low) / (high - low) * 50), 49)::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (measure)
    GROUP BY ALL
)
SELECT measure, bin, low + (high - low) * bin / 50 AS bin_low, low + (high - low) * (bin + 1) / 50 AS bin_high,
       coalesce(n, 0) AS trip_count
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
