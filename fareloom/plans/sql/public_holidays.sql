-- uses: dated_holidays
SELECT pickup_date, holiday FROM dated_holidays WHERE holiday_type <> 'Not a holiday'
