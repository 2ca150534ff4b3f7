-- uses: paid_trips, payment_labels
SELECT payment_label, count(*) AS trip_count,
       (row_number() OVER (ORDER BY count(*) DESC, payment_label))::INT AS place
FROM paid_trips JOIN payment_labels USING (payment_type)
GROUP BY payment_label
