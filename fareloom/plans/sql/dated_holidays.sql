SELECT try_strptime(holiday_date, '%d/%m/%Y')::DATE AS pickup_date, holiday, holiday_type
FROM holidays
WHERE regexp_full_match(holiday_date, '\d\d/\d\d/\d{4}') AND pickup_date IS NOT NULL
