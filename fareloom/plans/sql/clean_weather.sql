WITH typed AS (
    SELECT try_cast(valid_on AS DATE) AS weather_date, coalesce(wxcodes, '') AS codes,
           [CASE WHEN text = 'T' THEN 0 WHEN regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)') THEN text::DOUBLE END
            FOR text IN [high, max_smph, gust_smph, cloud_ss, precip, snow]] AS measures
    FROM weather_reports
    WHERE regexp_full_match(valid_on, '\d{4}-\d\d-\d\d') AND weather_date IS NOT NULL
), numbered AS (
    SELECT *, measures[2] AS wind, row_number() OVER (ORDER BY weather_date) AS n FROM typed
), known AS (
    SELECT n, wind FROM numbered WHERE wind IS NOT NULL
)
SELECT weather_date, measures[1] AS max_temp, d.wind AS reported_wind,
       coalesce(d.wind, a.wind + (b.wind - a.wind) / (b.n - a.n) * (d.n - a.n), a.wind) AS max_wind_speed,
       measures[3] AS gust_speed, measures[4] AS cloud_coverage, measures[5] AS precip, measures[6] AS snow,
       contains(codes, '1') AS fog, contains(codes, '2') AS low_vis, contains(codes, '3') AS thunder,
       contains(codes, '5') AS hail, contains(codes, '6') AS freezing_rain, contains(codes, '8') AS haze
FROM numbered d
ASOF LEFT JOIN known a ON d.n > a.n
ASOF LEFT JOIN known b ON d.n < b.n
