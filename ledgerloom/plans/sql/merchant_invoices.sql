-- Monthly invoices: first versions of payments as fees, later ones as corrections in the month they arrive.
WITH tx AS (
    SELECT DISTINCT payment_id, customer_id, payment_date, payment_method_id, total_volume, received_at FROM transactions
),
c AS (
    SELECT customer_id, custom_pricing_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
),
d AS (
    SELECT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM default_pricing
),
m AS (
    SELECT tx.*, c.custom_pricing_id, c.starts_at AS c_starts_at, c.fixed_rate AS cf, c.variable_rate AS cv,
           d.starts_at AS default_starts_at, d.ends_at AS d_ends, d.fixed_rate AS df, d.variable_rate AS dv
    FROM tx
    LEFT JOIN c ON c.customer_id = tx.customer_id AND c.payment_method_id = tx.payment_method_id
               AND tx.payment_date BETWEEN c.starts_at AND c.ends_at
    LEFT JOIN d ON d.payment_method_id = tx.payment_method_id AND tx.payment_date BETWEEN d.starts_at AND d.ends_at
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id, received_at
                   ORDER BY c_starts_at DESC NULLS LAST, custom_pricing_id DESC NULLS LAST, default_starts_at DESC NULLS LAST,
                            d_ends DESC NULLS LAST, df DESC NULLS LAST, dv DESC NULLS LAST) AS rn2
        FROM m)
    WHERE rn2 = 1
),
fees AS (
    SELECT payment_id, received_at, customer_id,
           (coalesce(cf, df, 0) + total_volume * coalesce(cv, dv, 0))::DECIMAL(17,5) AS fee
    FROM latest
),
v AS (
    SELECT *, row_number() OVER w AS version, lag(customer_id) OVER w AS old_customer, lag(fee) OVER w AS old_fee
    FROM fees WINDOW w AS (PARTITION BY payment_id ORDER BY received_at)
),
postings AS (
    SELECT customer_id, received_at, version = 1 AS first, fee AS amount FROM v
    UNION ALL SELECT old_customer, received_at, false, -old_fee FROM v WHERE version > 1
)
SELECT customer_id, date_trunc('month', received_at)::DATE AS invoice_month, count(*) FILTER (first)::BIGINT AS payments,
       coalesce(sum(amount) FILTER (first), 0)::DECIMAL(27,5) AS fees, coalesce(sum(amount) FILTER (NOT first), 0)::DECIMAL(27,5) AS corrections,
       sum(amount)::DECIMAL(28,5) AS total
FROM postings GROUP BY 1, 2
