-- Monthly payments rows whose merchant does not exist.
SELECT customer_id::BIGINT AS customer_id, payment_month, payment_method_id::INTEGER AS payment_method_id,
       total_transactions::BIGINT AS total_transactions, total_volume::DECIMAL(18,2) AS total_volume
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.customer_id = p.customer_id)
