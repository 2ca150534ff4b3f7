WITH responses AS (
    SELECT payload_id, fetched_at, json_extract(if(json_valid(payload), payload, '{}'), '$.results[*]') AS results
    FROM weather_payloads
), records AS (
    SELECT payload_id, fetched_at, unnest(results) AS record, generate_subscripts(results, 1) AS n FROM responses
), typed AS (
    SELECT *, (record ->> 'station') AS station, try_cast(record ->> 'valid' AS DATE) AS weather_date,
           [CASE WHEN text = 'T' THEN 0
                 WHEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') THEN text::DOUBLE END
            FOR text IN json_extract_string(record, ['high', 'max_smph', 'gust_smph', 'cloud_ss', 'precip', 'snow'])
           ] AS measures
    FROM records
    WHERE regexp_full_match(record ->> 'valid', '\d{4}-\d\d-\d\d')
)
SELECT station, weather_date, payload_id, measures[1] AS max_temp, measures[2] AS max_wind_speed,
       measures[3] AS gust_speed, measures[4] AS cloud_coverage, measures[5] AS precip, measures[6] AS snow,
       (record ->> 'wxcodes') AS wxcodes
FROM typed
WHERE station IS NOT NULL AND weather_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, weather_date ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
