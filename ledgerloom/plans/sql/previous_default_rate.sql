-- The list period in force before each contract.
WITH c AS (
    SELECT customer_id, custom_pricing_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
),
d AS (
    SELECT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM default_pricing
),
p AS (
    SELECT *, lag(custom_pricing_id) OVER w AS prev_id, lag(fixed_rate) OVER w AS prev_fixed,
           lag(variable_rate) OVER w AS prev_variable, lag(ends_at) OVER w AS prev_ends
    FROM c WINDOW w AS (PARTITION BY customer_id, payment_method_id ORDER BY ends_at, custom_pricing_id)
),
cand AS (
    SELECT p.*, d.starts_at AS d_starts, d.ends_at AS d_ends, d.fixed_rate AS d_fixed, d.variable_rate AS d_variable,
           row_number() OVER (PARTITION BY p.custom_pricing_id ORDER BY d.ends_at DESC NULLS LAST, d.starts_at DESC NULLS LAST,
                                   d.fixed_rate DESC NULLS LAST, d.variable_rate DESC NULLS LAST) AS rn
    FROM p LEFT JOIN d ON d.payment_method_id = p.payment_method_id AND d.starts_at < p.starts_at
        AND (p.prev_id IS NULL OR (p.prev_ends < d.ends_at AND p.starts_at - p.prev_ends > 1))
)
SELECT custom_pricing_id::BIGINT AS custom_pricing_id, d_starts AS default_starts_at, d_ends AS default_ends_at,
       d_fixed AS default_fixed_rate, d_variable AS default_variable_rate
FROM cand WHERE rn = 1
