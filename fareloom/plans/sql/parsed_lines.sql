-- Every line after the headers, with a map from column name to text and whether it can be read.
WITH declared AS (
    SELECT unnest(['vendorid', 'ratecodeid', 'pulocationid', 'dolocationid', 'payment_type']) AS name, 'whole' AS kind
    UNION ALL SELECT unnest(['tpep_pickup_datetime', 'tpep_dropoff_datetime']), 'time'
    UNION ALL SELECT 'store_and_fwd_flag', 'text'
    UNION ALL SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                             'tolls_amount', 'improvement_surcharge', 'total_amount', 'airport_fee']), 'decimal'
), split AS (
    SELECT file_name, line_no,
           [if(field LIKE '"%', replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)] AS fields
    FROM trip_lines
), headers AS (
    SELECT file_name, [lower(field) FOR field IN fields] AS names FROM split WHERE line_no = 1
), bound AS (
    SELECT file_name, line_no, name, kind, len(fields) = len(names) AS fits,
           NOT coalesce(list_contains(names, name), false) AS absent,
           nullif(nullif(fields[list_position(names, name)], ''), 'NaN') AS text
    FROM split LEFT JOIN headers USING (file_name), declared
)
SELECT file_name, line_no, map(list(name ORDER BY name), list(text ORDER BY name)) AS texts,
       count(*) FILTER (absent) AS missing_columns,
       bool_and(coalesce(fits, false) AND CASE
           WHEN text IS NULL OR kind = 'text' THEN true
           WHEN kind = 'decimal' THEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)')
           WHEN kind = 'whole' THEN regexp_full_match(text, '-?\d+(\.0*)?') AND try_cast(text AS BIGINT) IS NOT NULL
           ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
       END) AS readable
FROM bound
GROUP BY ALL
