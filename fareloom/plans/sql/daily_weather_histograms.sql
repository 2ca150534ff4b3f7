-- uses: daily_variables
WITH ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM daily_variables
    WHERE x IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT measure, least(floor((x - low) / (high - low) * 10), 9)::INT AS bin, count(x) AS n
    FROM daily_variables JOIN ranges USING (measure)
    GROUP BY ALL
)
SELECT measure, bin, low + (high - low) * bin / 10 AS bin_low, low + (high - low) * (bin + 1) / 10 AS bin_high,
       coalesce(n, 0) AS day_count
FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
