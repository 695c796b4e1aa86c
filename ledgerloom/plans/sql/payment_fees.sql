-- Fee of every valid payment under contracts with fallback to list prices.
WITH tx AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM transactions)
    WHERE rn = 1
),
c AS (
    SELECT customer_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
),
d AS (
    SELECT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM default_pricing
),
m AS (
    SELECT tx.payment_id, tx.total_volume,
           coalesce(c.fixed_rate, d.fixed_rate, 0)::DECIMAL(5,3) AS fixed_rate,
           coalesce(c.variable_rate, d.variable_rate, 0)::DECIMAL(5,3) AS variable_rate
    FROM tx
    LEFT JOIN c ON c.customer_id = tx.customer_id AND c.payment_method_id = tx.payment_method_id
               AND tx.payment_date BETWEEN c.starts_at AND c.ends_at
    LEFT JOIN d ON d.payment_method_id = tx.payment_method_id
               AND tx.payment_date BETWEEN d.starts_at AND d.ends_at
)
SELECT payment_id::BIGINT AS payment_id,
       total_volume::DECIMAL(10,2) AS total_volume,
       fixed_rate,
       variable_rate,
       fixed_rate AS total_fixed_fee,
       (total_volume * variable_rate)::DECIMAL(16,5) AS total_variable_fee,
       (fixed_rate + total_volume * variable_rate)::DECIMAL(17,5) AS total_fee
FROM m
