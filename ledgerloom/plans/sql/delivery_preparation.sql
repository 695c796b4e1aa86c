-- Cleaned order log with calendar fields; rows with unreadable times are left out.
WITH t AS (SELECT *, coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) AS ts FROM deliveries)
SELECT CAST(ts AS DATE) AS date, strftime(ts, '%A') AS day_name, isodow(ts)::INTEGER AS weekday,
       day(ts)::INTEGER AS day_of_month, month(ts)::INTEGER AS month_number,
       upper(left(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS country, restaurant_id::BIGINT AS restaurant_id,
       upper(left(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(restaurant_name, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS restaurant_name,
       upper(left(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS order_state,
       upper(left(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(cancel_reason, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS cancel_reason,
       upper(left(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) = 'Delivered' AS delivered
FROM t WHERE ts IS NOT NULL
