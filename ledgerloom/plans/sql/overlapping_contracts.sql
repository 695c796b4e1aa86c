-- Pairs of rate intervals sharing at least one day.
WITH c AS (
    SELECT customer_id, custom_pricing_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
),
dd AS (
    SELECT DISTINCT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM default_pricing
)
SELECT 'custom' AS source, a.customer_id::BIGINT AS customer_id, a.payment_method_id::INTEGER AS payment_method_id,
       a.custom_pricing_id::BIGINT AS first_id, b.custom_pricing_id::BIGINT AS second_id,
       a.starts_at AS first_starts_at, b.starts_at AS second_starts_at,
       (least(a.ends_at, b.ends_at) - greatest(a.starts_at, b.starts_at) + 1)::INTEGER AS overlap_days
FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.payment_method_id = b.payment_method_id
    AND a.custom_pricing_id < b.custom_pricing_id AND a.starts_at <= b.ends_at AND b.starts_at <= a.ends_at
UNION ALL
SELECT 'default', NULL::BIGINT, x.payment_method_id::INTEGER, NULL::BIGINT, NULL::BIGINT, x.starts_at, y.starts_at,
       (least(x.ends_at, y.ends_at) - greatest(x.starts_at, y.starts_at) + 1)::INTEGER
FROM dd x JOIN dd y ON x.payment_method_id = y.payment_method_id AND x.starts_at < y.starts_at
    AND x.starts_at <= y.ends_at AND y.starts_at <= x.ends_at
