-- Daily delivered orders, one column per country.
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
)
SELECT date,
       nullif(count(*) FILTER (WHERE country = 'Estonia'), 0)::BIGINT AS Estonia,
       nullif(count(*) FILTER (WHERE country = 'Kenya'), 0)::BIGINT AS Kenya,
       nullif(count(*) FILTER (WHERE country = 'Portugal'), 0)::BIGINT AS Portugal,
       nullif(count(*) FILTER (WHERE country = 'Uganda'), 0)::BIGINT AS Uganda
FROM o WHERE order_state = 'Delivered' GROUP BY 1
