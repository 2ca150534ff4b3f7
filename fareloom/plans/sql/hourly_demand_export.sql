-- uses: demand_history
SELECT * EXCLUDE (time_of_day, band_rank) FROM demand_history
