-- Current payments with a known merchant and a method.
WITH tx AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM transactions)
    WHERE rn = 1
)
SELECT payment_id::BIGINT AS payment_id, customer_id::BIGINT AS customer_id, payment_date,
       payment_method_id::INTEGER AS payment_method_id, total_volume::DECIMAL(10,2) AS total_volume, received_at
FROM tx
WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM merchants)
