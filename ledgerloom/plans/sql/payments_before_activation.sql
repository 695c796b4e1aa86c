-- Monthly payments rows dated before the merchant's activation month.
SELECT p.customer_id::BIGINT AS customer_id, p.payment_month, p.payment_method_id::INTEGER AS payment_method_id,
       p.total_transactions::BIGINT AS total_transactions, p.total_volume::DECIMAL(18,2) AS total_volume, m.first_payment_date
FROM payments p JOIN merchants m USING (customer_id)
WHERE m.first_payment_date IS NOT NULL AND p.payment_month < date_trunc('month', m.first_payment_date)::DATE
