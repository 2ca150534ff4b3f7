-- uses: ingest_weather_json
WITH numbered AS (
    SELECT station, weather_date, max_wind_speed AS wind,
           row_number() OVER (PARTITION BY station ORDER BY weather_date) AS n
    FROM ingest_weather_json
), known AS (
    SELECT station, n, wind FROM numbered WHERE wind IS NOT NULL
)
SELECT d.station, d.weather_date,
       coalesce(d.wind, a.wind + (b.wind - a.wind) / (b.n - a.n) * (d.n - a.n), a.wind) AS max_wind_speed,
       d.wind IS NULL AND a.wind IS NOT NULL AS was_filled
FROM numbered d
ASOF LEFT JOIN known a ON d.station = a.station AND d.n > a.n
ASOF LEFT JOIN known b ON d.station = b.station AND d.n < b.n
