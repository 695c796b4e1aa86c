-- Merchants without any monthly payments row.
SELECT customer_id::BIGINT AS customer_id, channel::INTEGER AS channel, first_payment_date
FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = m.customer_id)
