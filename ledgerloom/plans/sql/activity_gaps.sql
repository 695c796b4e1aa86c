-- Merchant-months that follow a month with zero volume.
WITH pm AS (
    SELECT customer_id, date_trunc('month', payment_month)::DATE AS payment_month, payment_method_id,
           total_transactions, total_volume
    FROM (SELECT DISTINCT * FROM payments)
),
b AS (SELECT min(payment_month) AS lo, max(payment_month) AS hi FROM pm),
spine AS (
    SELECT a.customer_id, a.channel, a.fpm,
           unnest(generate_series(greatest(a.fpm, b.lo), b.hi, INTERVAL 1 MONTH))::DATE AS payment_month
    FROM (SELECT customer_id, channel, date_trunc('month', first_payment_date)::DATE AS fpm
          FROM merchants WHERE first_payment_date IS NOT NULL) a, b
    WHERE a.fpm <= b.hi
),
panel AS (
    SELECT s.customer_id, s.payment_month, s.channel, s.fpm AS first_payment_month, p.payment_method_id,
           coalesce(p.total_transactions, 0)::BIGINT AS total_transactions,
           coalesce(p.total_volume, 0)::DECIMAL(18,2) AS total_volume,
           coalesce((p.total_transactions * r.fixed_rate)::DOUBLE, 0) AS fixed_commission,
           coalesce((p.total_volume * r.variable_rate)::DOUBLE, 0) AS variable_commission,
           coalesce((p.total_transactions * r.fixed_rate + p.total_volume * r.variable_rate)::DOUBLE, 0) AS total_commission
    FROM spine s
    LEFT JOIN pm p ON p.customer_id = s.customer_id AND p.payment_month = s.payment_month
    LEFT JOIN payment_methods r ON r.payment_method_id = p.payment_method_id
),
np AS (SELECT customer_id FROM merchants m WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = m.customer_id)),
v AS (SELECT customer_id, payment_month, sum(total_volume) AS total_volume FROM panel GROUP BY 1, 2),
l AS (SELECT *, lag(total_volume) OVER (PARTITION BY customer_id ORDER BY payment_month) AS previous_volume FROM v),
gaps AS (
    SELECT * FROM l
    WHERE previous_volume = 0
      AND payment_month > (SELECT min(payment_month) FROM panel) AND payment_month < (SELECT max(payment_month) FROM panel)
      AND customer_id NOT IN (SELECT customer_id FROM np)
),
seg AS (
    SELECT DISTINCT 'never_paid' AS segment, customer_id FROM np
    UNION SELECT DISTINCT 'gaps', customer_id FROM gaps
)
SELECT customer_id::BIGINT AS customer_id, payment_month, total_volume::DECIMAL(28,2) AS total_volume,
       previous_volume::DECIMAL(28,2) AS previous_volume
FROM gaps
