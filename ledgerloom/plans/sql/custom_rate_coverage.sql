-- Monthly share of payments priced by contracts, list prices only, or nothing.
WITH tx AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM transactions)
    WHERE rn = 1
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
        SELECT *, row_number() OVER (PARTITION BY payment_id
                   ORDER BY c_starts_at DESC NULLS LAST, custom_pricing_id DESC NULLS LAST, default_starts_at DESC NULLS LAST,
                            d_ends DESC NULLS LAST, df DESC NULLS LAST, dv DESC NULLS LAST) AS rn2
        FROM m)
    WHERE rn2 = 1
),
fees AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume, custom_pricing_id, default_starts_at,
           coalesce(cf, df, 0)::DECIMAL(5,3) AS fixed_rate, coalesce(cv, dv, 0)::DECIMAL(5,3) AS variable_rate
    FROM latest
),
g AS (
    SELECT date_trunc('month', payment_date)::DATE AS month,
           CASE WHEN custom_pricing_id IS NOT NULL THEN 'custom' WHEN default_starts_at IS NOT NULL THEN 'default' ELSE 'none' END AS source,
           count(*)::BIGINT AS payments, sum(total_volume)::DECIMAL(20,2) AS volume
    FROM fees GROUP BY 1, 2
)
SELECT month, source, payments, volume, 100.0 * payments / sum(payments) OVER (PARTITION BY month) AS payment_share
FROM g
