-- uses: paid_trips, payment_labels
WITH cells AS (
    SELECT payment_label, measure, ln(1 + amount) AS x
    FROM (UNPIVOT paid_trips ON fare_amount, tip_amount, total_amount INTO NAME measure VALUE amount)
    JOIN payment_labels USING (payment_type)
    WHERE payment_type IN (1, 2)
), ranges AS (
    SELECT payment_label, measure,
           min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM cells
    GROUP BY ALL
), counts AS (
    SELECT payment_label, measure, least(floor((x - low) / (high - low) * 100), 99)::INT AS bin, count(*) AS n
    FROM cells JOIN ranges USING (payment_label, measure)
    GROUP BY ALL
)
SELECT payment_label, measure, bin, low + (high - low) * bin / 100 AS bin_low,
       low + (high - low) * (bin + 1) / 100 AS bin_high, coalesce(n, 0) AS trip_count
FROM (SELECT *, unnest(range(100))::INT AS bin FROM ranges) LEFT JOIN counts USING (payment_label, measure, bin)
