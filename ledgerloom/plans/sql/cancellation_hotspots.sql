-- Restaurants failing orders on request above their country's mean, with over 3% of its orders.
WITH o AS (
    SELECT CAST(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) AS DATE) AS date,
           upper(left(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS country, restaurant_id,
           upper(left(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS restaurant_name,
           upper(left(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS order_state,
           upper(left(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS cancel_reason
    FROM deliveries WHERE coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) IS NOT NULL
),
dco AS (
    SELECT date, country, isodow(date)::INTEGER AS weekday, count(*)::BIGINT AS orders
    FROM o WHERE order_state = 'Delivered' GROUP BY 1, 2
),
g AS (
    SELECT country, restaurant_id, restaurant_name, count(*)::BIGINT AS orders,
           count(*) FILTER (WHERE order_state <> 'Delivered')::BIGINT AS cancelled,
           count(*) FILTER (WHERE cancel_reason = 'Restaurant asked support to fail the order')::BIGINT AS asked_to_cancel
    FROM o GROUP BY 1, 2, 3
),
s AS (SELECT *, 100.0 * asked_to_cancel / nullif(cancelled, 0) AS share FROM g),
rc AS (
    SELECT country, restaurant_id::BIGINT AS restaurant_id, restaurant_name, orders, cancelled, asked_to_cancel, share,
           100.0 * orders / sum(orders) OVER (PARTITION BY country) AS orders_share, avg(share) OVER (PARTITION BY country) AS mean_share
    FROM s
)
SELECT * FROM rc WHERE share > mean_share AND orders_share > 3
