-- uses: wide_days, dated_holidays
SELECT h.pickup_date AS holiday_date, holiday, holiday_type, dayname(h.pickup_date) AS day_name,
       coalesce(d.total_ride_count, 0) AS rides,
       (SELECT avg(u.total_ride_count) FROM wide_days u
        WHERE isodow(u.pickup_date) = isodow(h.pickup_date)
          AND u.pickup_date NOT IN (SELECT pickup_date FROM dated_holidays)) AS usual_rides
FROM dated_holidays h LEFT JOIN wide_days d USING (pickup_date)
