-- Change of monthly commission by what each merchant did: every merchant and month is looked up on its own.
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
m AS (
    SELECT customer_id, channel, payment_month, bool_or(total_transactions <> 0 OR total_volume <> 0) AS active,
           sum(total_commission) AS commission
    FROM panel GROUP BY 1, 2, 3
),
j AS (
    SELECT m.*, coalesce(p.active, false) AS was_active, coalesce(p.commission, 0) AS previous_commission,
           EXISTS (FROM m e WHERE e.customer_id = m.customer_id AND e.payment_month < m.payment_month AND e.active) AS ever_active
    FROM m LEFT JOIN m p ON p.customer_id = m.customer_id AND p.payment_month = m.payment_month - INTERVAL 1 MONTH
    WHERE m.payment_month > (SELECT min(payment_month) FROM panel)
)
SELECT payment_month, channel::INTEGER AS channel,
       CASE WHEN NOT active THEN 'lost' WHEN was_active THEN 'kept' WHEN ever_active THEN 'returned' ELSE 'new' END AS movement,
       count(*) AS customers, sum(commission) AS commission, sum(previous_commission) AS previous_commission,
       round(sum(commission) - sum(previous_commission), 6) AS change
FROM j WHERE active OR was_active GROUP BY 1, 2, 3
