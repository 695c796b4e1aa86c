-- Each contract with the previous contract of the same merchant and method.
WITH c AS (
    SELECT customer_id, custom_pricing_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
)
SELECT custom_pricing_id::BIGINT AS custom_pricing_id, customer_id::BIGINT AS customer_id, payment_method_id::INTEGER AS payment_method_id,
       starts_at, ends_at,
       lag(custom_pricing_id) OVER w::BIGINT AS prev_custom_pricing_id,
       lag(fixed_rate) OVER w AS prev_fixed_rate,
       lag(variable_rate) OVER w AS prev_variable_rate,
       lag(ends_at) OVER w AS prev_ends_at
FROM c
WINDOW w AS (PARTITION BY customer_id, payment_method_id ORDER BY ends_at, custom_pricing_id)
