-- Daily country orders followed by the weekday-trend forecast.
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
f0 AS (SELECT min(date) AS first_day, max(date) AS last_day FROM dco),
coef AS (
    SELECT country, weekday,
           CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(orders::DOUBLE, (date - first_day)::DOUBLE) END AS slope,
           CASE WHEN count(*) < 2 THEN avg(orders::DOUBLE)
                ELSE regr_intercept(orders::DOUBLE, (date - first_day)::DOUBLE) END AS intercept
    FROM dco, f0 GROUP BY 1, 2
),
fut AS (
    SELECT c.country, unnest(generate_series(last_day + 1, last_day + 31, INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT country FROM dco) c, f0
),
rows_ AS (
    SELECT country, date, weekday, orders, false AS is_forecast FROM dco
    UNION ALL SELECT country, date, isodow(date)::INTEGER, 0::BIGINT, true FROM fut
),
trend AS (
    SELECT r.country, r.date, r.weekday, r.orders, c.intercept + c.slope * (r.date - f0.first_day)::DOUBLE AS predicted, r.is_forecast
    FROM rows_ r CROSS JOIN f0 LEFT JOIN coef c USING (country, weekday)
)
SELECT country, date, orders AS actual, 0.0 AS predicted, false AS is_forecast FROM dco
UNION ALL
SELECT country, date, 0::BIGINT, predicted, true FROM trend WHERE is_forecast
