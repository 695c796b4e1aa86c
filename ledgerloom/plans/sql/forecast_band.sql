-- Quadratic forecast with a band of one observed standard deviation.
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
h AS (SELECT country, date, orders, (row_number() OVER (PARTITION BY country ORDER BY date) - 1)::INTEGER AS position FROM dco),
s0 AS (SELECT country, count(*) AS n, avg(position::DOUBLE) AS pm FROM h GROUP BY 1),
m AS (
    SELECT country, any_value(n) AS n, any_value(pm) AS pm,
           sum((position - pm) ^ 2) AS s2, sum((position - pm) ^ 3) AS s3, sum((position - pm) ^ 4) AS s4,
           sum(orders::DOUBLE) AS sy, sum((position - pm) * orders) AS sty, sum((position - pm) ^ 2 * orders) AS st2y
    FROM h JOIN s0 USING (country) GROUP BY 1
),
coef AS (
    SELECT country, n, pm,
           CASE WHEN n >= 3 THEN (sy * (s2 * s4 - s3 * s3) - 0.0 * (sty * s4 - s3 * st2y) + s2 * (sty * s3 - s2 * st2y)) / (n * (s2 * s4 - s3 * s3) - 0.0 * (0.0 * s4 - s3 * s2) + s2 * (0.0 * s3 - s2 * s2)) WHEN n = 2 THEN sy / n ELSE sy END AS a,
           CASE WHEN n >= 3 THEN (n * (sty * s4 - s3 * st2y) - sy * (0.0 * s4 - s3 * s2) + s2 * (0.0 * st2y - sty * s2)) / (n * (s2 * s4 - s3 * s3) - 0.0 * (0.0 * s4 - s3 * s2) + s2 * (0.0 * s3 - s2 * s2)) WHEN n = 2 THEN sty / nullif(s2, 0) ELSE 0.0 END AS b,
           CASE WHEN n >= 3 THEN (n * (s2 * st2y - sty * s3) - 0.0 * (0.0 * st2y - sty * s2) + sy * (0.0 * s3 - s2 * s2)) / (n * (s2 * s4 - s3 * s3) - 0.0 * (0.0 * s4 - s3 * s2) + s2 * (0.0 * s3 - s2 * s2)) ELSE 0.0 END AS c
    FROM m
),
allpos AS (
    SELECT country, position, date, orders FROM h
    UNION ALL
    SELECT country, unnest(range(n::INTEGER, (n + 31)::INTEGER))::INTEGER, NULL::DATE, NULL::BIGINT FROM coef
),
quad AS (
    SELECT p.country, p.position, p.date, p.orders,
           a + b * (p.position - pm) + c * (p.position - pm) * (p.position - pm) AS predicted, p.position >= n AS is_forecast
    FROM allpos p JOIN coef USING (country)
),
band AS (
    SELECT q.country, q.position, q.predicted, q.predicted - sd AS lower, q.predicted + sd AS upper, q.is_forecast
    FROM quad q LEFT JOIN (SELECT country, coalesce(stddev_samp(orders::DOUBLE), 0.0) AS sd FROM dco GROUP BY 1) USING (country)
)
SELECT * FROM band
