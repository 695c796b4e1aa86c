-- Agreement of merchants, payments and the panel on customers and months.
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
pairs AS (
    SELECT 'customers' AS "check", l.k AS lk, r.k AS rk
    FROM (SELECT DISTINCT customer_id AS k FROM merchants WHERE customer_id IS NOT NULL) l
    FULL JOIN (SELECT DISTINCT customer_id AS k FROM panel) r ON l.k = r.k
    UNION ALL
    SELECT 'paying_customers', l.k, r.k
    FROM (SELECT DISTINCT customer_id AS k FROM payments) l
    FULL JOIN (SELECT DISTINCT customer_id AS k FROM payments WHERE customer_id IN (SELECT customer_id FROM merchants)) r ON l.k = r.k
    UNION ALL
    SELECT 'months', CAST(epoch(l.k) AS BIGINT), CAST(epoch(r.k) AS BIGINT)
    FROM (SELECT DISTINCT date_trunc('month', payment_month)::DATE AS k FROM payments) l
    FULL JOIN (SELECT DISTINCT payment_month AS k FROM panel) r ON l.k = r.k
)
SELECT "check", count(lk)::BIGINT AS left_count, count(rk)::BIGINT AS right_count,
       count(*) FILTER (WHERE rk IS NULL)::BIGINT AS only_left, count(*) FILTER (WHERE lk IS NULL)::BIGINT AS only_right,
       count(*) FILTER (WHERE rk IS NULL) = 0 AND count(*) FILTER (WHERE lk IS NULL) = 0 AS equal
FROM pairs GROUP BY 1
