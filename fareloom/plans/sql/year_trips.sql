-- uses: valid_trips
SELECT * FROM valid_trips WHERE year(pickup_date) = 2024
