-- Commission, transactions and merchants per channel with shares of the panel.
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
t AS (SELECT sum(total_commission) AS tc, sum(total_transactions) AS tt, count(DISTINCT customer_id) AS tu FROM panel)
SELECT channel::INTEGER AS channel, sum(total_commission) AS commission, sum(total_transactions)::BIGINT AS transactions,
       count(DISTINCT customer_id)::BIGINT AS customers,
       100.0 * sum(total_commission) / nullif(any_value(tc), 0) AS commission_share,
       100.0 * sum(total_transactions) / nullif(any_value(tt), 0) AS transaction_share,
       100.0 * count(DISTINCT customer_id) / nullif(any_value(tu), 0) AS customer_share
FROM panel, t GROUP BY 1
