-- Upper-outlier merchants by activation month with a running total.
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
med AS (
    SELECT customer_id, median(CASE WHEN total_transactions > 0 THEN total_volume::DOUBLE / total_transactions END) AS median_ticket
    FROM panel GROUP BY 1
),
q AS (
    SELECT quantile_cont(median_ticket, 0.25) AS q1, quantile_cont(median_ticket, 0.75) AS q3 FROM med WHERE median_ticket IS NOT NULL
),
outl AS (
    SELECT customer_id, median_ticket,
           coalesce(median_ticket < q1 - 1.5 * (q3 - q1) OR median_ticket > q3 + 1.5 * (q3 - q1), false) AS is_outlier,
           coalesce(median_ticket > q3 + 1.5 * (q3 - q1), false) AS is_upper_outlier
    FROM med, q
),
g AS (
    SELECT date_trunc('month', m.first_payment_date)::DATE AS first_payment_month, count(DISTINCT m.customer_id)::BIGINT AS customers
    FROM merchants m WHERE m.customer_id IN (SELECT customer_id FROM outl WHERE is_upper_outlier) AND m.first_payment_date IS NOT NULL
    GROUP BY 1
)
SELECT first_payment_month, customers,
       (sum(customers) OVER (ORDER BY first_payment_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative_customers
FROM g
