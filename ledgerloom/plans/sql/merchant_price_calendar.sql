-- Rates in force per merchant and method: every day is priced on its own, then equal neighbours are joined.
WITH c AS (
    SELECT DISTINCT customer_id, payment_method_id, custom_pricing_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM custom_pricing
),
d AS (
    SELECT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate FROM default_pricing
),
list_days AS (
    SELECT * FROM (
        SELECT payment_method_id, fixed_rate, variable_rate, starts_at, ends_at,
               unnest(generate_series(starts_at, ends_at, INTERVAL 1 DAY))::DATE AS day
        FROM d)
    QUALIFY row_number() OVER (PARTITION BY payment_method_id, day
                               ORDER BY starts_at DESC, ends_at DESC, fixed_rate DESC NULLS LAST, variable_rate DESC NULLS LAST) = 1
),
contract_days AS (
    SELECT * FROM (
        SELECT customer_id, payment_method_id, custom_pricing_id, fixed_rate, variable_rate, starts_at,
               unnest(generate_series(starts_at, ends_at, INTERVAL 1 DAY))::DATE AS day
        FROM c)
    QUALIFY row_number() OVER (PARTITION BY customer_id, payment_method_id, day ORDER BY starts_at DESC, custom_pricing_id DESC) = 1
),
listed AS (
    SELECT p.customer_id, l.* FROM (SELECT DISTINCT customer_id, payment_method_id FROM c) p JOIN list_days l USING (payment_method_id)
),
days AS (
    SELECT customer_id, payment_method_id, day, k.custom_pricing_id,
           coalesce(k.fixed_rate, l.fixed_rate, 0)::DECIMAL(5,3) AS fixed_rate,
           coalesce(k.variable_rate, l.variable_rate, 0)::DECIMAL(5,3) AS variable_rate
    FROM contract_days k FULL JOIN listed l USING (customer_id, payment_method_id, day)
),
-- Consecutive days with equal rates keep the same distance between day and row number.
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY customer_id, payment_method_id, custom_pricing_id, fixed_rate, variable_rate
                                       ORDER BY day)::INTEGER AS run
    FROM days
)
SELECT customer_id, payment_method_id, min(day) AS valid_from, max(day) AS valid_to, custom_pricing_id, fixed_rate, variable_rate
FROM runs GROUP BY customer_id, payment_method_id, custom_pricing_id, fixed_rate, variable_rate, run
