-- Population z-scores of the three merchant features.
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
cc AS (
    SELECT customer_id, count(DISTINCT payment_month) AS months, sum(total_commission) AS total_commission,
           sum(total_transactions) AS tt, sum(total_volume) AS tv
    FROM panel GROUP BY 1
),
avgc AS (
    SELECT (SELECT sum(total_commission) FROM panel)::DOUBLE
           / nullif((SELECT count(*) FROM (SELECT DISTINCT customer_id, payment_month FROM panel)), 0) AS a
),
f AS (
    SELECT customer_id, tt::DOUBLE / nullif(months, 0) AS t, tv::DOUBLE / nullif(months, 0) AS v,
           total_commission / nullif(months, 0) AS c
    FROM cc
),
s AS (SELECT avg(t) AS mt, stddev_pop(t) AS st, avg(v) AS mv, stddev_pop(v) AS sv, avg(c) AS mc, stddev_pop(c) AS sc FROM f)
SELECT customer_id::BIGINT AS customer_id,
       CASE WHEN st = 0 OR st IS NULL THEN 0.0 ELSE (t - mt) / st END AS transactions_per_month,
       CASE WHEN sv = 0 OR sv IS NULL THEN 0.0 ELSE (v - mv) / sv END AS volume_per_month,
       CASE WHEN sc = 0 OR sc IS NULL THEN 0.0 ELSE (c - mc) / sc END AS commission_per_month
FROM f, s
