-- Which text columns of the order log hold date-times, and which hold unreadable values.
WITH cells AS (
    SELECT 'created_date' AS column_name, created_date AS v FROM deliveries
    UNION ALL SELECT 'country', country FROM deliveries
    UNION ALL SELECT 'restaurant_name', restaurant_name FROM deliveries
    UNION ALL SELECT 'order_state', order_state FROM deliveries
    UNION ALL SELECT 'cancel_reason', cancel_reason FROM deliveries
),
g AS (
    SELECT column_name, count(v)::BIGINT AS non_null,
           count(coalesce(try_strptime(v, '%Y-%m-%d %H:%M:%S'), try_strptime(v, '%d.%m.%Y %H:%M')))::BIGINT AS parsed
    FROM cells GROUP BY 1
)
SELECT column_name, non_null, parsed, parsed > 0 AS is_date, parsed > 0 AND parsed < non_null AS has_invalid FROM g
