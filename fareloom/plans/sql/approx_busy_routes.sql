-- uses: year_trips
SELECT pulocationid, dolocationid, count(*) AS rides_estimate, (sum(count(*)) OVER ())::BIGINT AS all_rides
FROM year_trips
WHERE dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY rides_estimate * 200 >= all_rides
