-- First and last valid payment per merchant and the lag from activation.
WITH tx AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM transactions)
    WHERE rn = 1
),
p AS (
    SELECT customer_id, min(payment_date) AS first_payment, max(payment_date) AS last_payment, count(*)::BIGINT AS payments
    FROM tx WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT m.customer_id::BIGINT AS customer_id, p.first_payment, p.last_payment, p.payments,
       (p.first_payment - m.first_payment_date)::INTEGER AS activation_lag_days
FROM merchants m LEFT JOIN p USING (customer_id)
