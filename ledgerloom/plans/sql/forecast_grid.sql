-- Every restaurant with delivered orders x each of the next 31 days.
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
dro AS (SELECT date, country, restaurant_id FROM o WHERE order_state = 'Delivered' GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT country, restaurant_id FROM dro),
g AS (SELECT e.country, e.restaurant_id, unnest(generate_series(l.last + 1, l.last + 31, INTERVAL 1 DAY))::DATE AS date
      FROM e, (SELECT max(date) AS last FROM dro) l)
SELECT country, restaurant_id::BIGINT AS restaurant_id, date, isodow(date)::INTEGER AS weekday,
       day(date)::INTEGER AS day_of_month, month(date)::INTEGER AS month_number
FROM g
