-- Running commission per cohort and channel as a multiple of one month's spend.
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
a AS (
    SELECT first_payment_month AS cohort_month, channel, payment_month,
           ((year(payment_month) - year(first_payment_month)) * 12 + month(payment_month) - month(first_payment_month))::INTEGER AS age_months,
           sum(total_commission) AS total_commission
    FROM panel WHERE channel IS NOT NULL GROUP BY 1, 2, 3
),
pb AS (
    SELECT *, sum(total_commission) OVER (PARTITION BY cohort_month, channel ORDER BY payment_month
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_commission
    FROM a
)
SELECT cohort_month, channel::INTEGER AS channel, payment_month, age_months, total_commission, cumulative_commission,
       cumulative_commission / 10000.0 AS cost_return_rate
FROM pb
