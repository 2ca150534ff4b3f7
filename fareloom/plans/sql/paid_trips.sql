-- uses: valid_trips
SELECT * FROM valid_trips WHERE total_amount > 0 AND tip_amount >= 0
