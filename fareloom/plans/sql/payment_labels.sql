SELECT * FROM (
    VALUES (0, 'Flex Fare'), (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'), (4, 'Dispute'),
           (5, 'Unknown'), (6, 'Voided Trip')
) AS labels(payment_type, payment_label)
