-- Runs of days on which a restaurant asks to fail more orders than is usual in its country, each day judged by seven.
WITH o AS (
    SELECT CAST(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) AS DATE) AS date,
           upper(left(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS country, restaurant_id,
           upper(left(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS restaurant_name,
           upper(left(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) = 'Delivered' AS delivered,
           upper(left(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS cancel_reason
    FROM deliveries
    WHERE coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) IS NOT NULL
),
k AS (SELECT * FROM o WHERE country <> ''),
days AS (SELECT unnest(generate_series(min(date) + 6, max(date), INTERVAL 1 DAY))::DATE AS day FROM k),
g AS (
    SELECT country, restaurant_id, day, count(*) AS orders,
           100.0 * count(*) FILTER (WHERE cancel_reason = 'Restaurant asked support to fail the order')
               / nullif(count(*) FILTER (WHERE NOT delivered), 0) AS share
    FROM days JOIN k ON date BETWEEN day - 6 AND day GROUP BY 1, 2, 3
),
w AS (
    SELECT *, avg(share) OVER c AS mean_share, 100.0 * orders / sum(orders) OVER c AS orders_share
    FROM g WINDOW c AS (PARTITION BY country, day)
),
runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY country, restaurant_id ORDER BY day)::INTEGER AS run
    FROM w WHERE share - mean_share > 1e-9 AND orders_share > 3
),
alerts AS (
    SELECT country, restaurant_id, min(day) AS alert_from, max(day) AS alert_to, max(share) AS peak_share
    FROM runs GROUP BY country, restaurant_id, run
)
SELECT country, restaurant_id::BIGINT AS restaurant_id, alert_from, alert_to, peak_share,
       (SELECT count(*) FROM k WHERE k.country = a.country AND k.restaurant_id = a.restaurant_id AND date BETWEEN alert_from - 6 AND alert_to
           AND cancel_reason = 'Restaurant asked support to fail the order') AS asked_to_cancel
FROM alerts a
