-- Weekly change in revenue per category, split into items sold, prices and discounts.
WITH r AS (
    SELECT time,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_0,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_1,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_2, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_2, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_2,
           coalesce(price_before_discount_includ_vat_eur, 0) AS price, coalesce(discount_value_eur, 0) AS discount,
           coalesce(item_cogs_net_vat_eur, 0) AS cogs, coalesce(num_of_sold_sku_items, 0) AS sold,
           coalesce(waste_num_of_items, 0) AS waste, coalesce(unique_skus_listed, 0) AS listed,
           coalesce(unique_skus_sold, 0) AS skus_sold, CAST(time AS DATE) AS date
    FROM retail
),
rp AS (
    SELECT *, (date + CAST(7 - isodow(date) AS INTEGER))::DATE AS week_end,
           (price * sold)::DECIMAL(38,2) AS rb, ((price - discount) * sold)::DECIMAL(38,2) AS ra,
           (((price - discount) * sold)::DECIMAL(38,2) - cogs * sold)::DECIMAL(38,2) AS pbw,
           (waste * cogs)::DECIMAL(38,2) AS wc
    FROM r
),
w AS (
    SELECT category_level_0 AS c0, category_level_1 AS c1, category_level_2 AS c2, week_end,
           sum(sold)::DOUBLE AS q, sum(rb) AS b, sum(ra) AS a
    FROM rp GROUP BY ALL
),
keys AS (
    SELECT c0, c1, c2, week_end FROM w UNION SELECT c0, c1, c2, (week_end + 7)::DATE FROM w
),
p AS (
    SELECT k.*, coalesce(n.q, 0) AS q, coalesce(n.b, 0) AS b, coalesce(n.a, 0) AS a,
           coalesce(o.q, 0) AS q0, coalesce(o.b, 0) AS b0, coalesce(o.a, 0) AS a0
    FROM keys k
    LEFT JOIN w n ON (n.c0, n.c1, n.c2, n.week_end) = (k.c0, k.c1, k.c2, k.week_end)
    LEFT JOIN w o ON (o.c0, o.c1, o.c2, o.week_end) = (k.c0, k.c1, k.c2, k.week_end - 7)
    WHERE k.week_end > (SELECT min(week_end) FROM w) AND k.week_end <= (SELECT max(week_end) FROM w)
),
e AS (
    SELECT *, a - a0 AS change,
           CASE WHEN q0 = 0 THEN (a - a0)::DOUBLE ELSE (q - q0) * a0::DOUBLE / q0 END AS volume,
           CASE WHEN q0 = 0 THEN 0.0 ELSE b::DOUBLE - q * b0::DOUBLE / q0 END AS price
    FROM p
)
SELECT c0 AS category_level_0, c1 AS category_level_1, c2 AS category_level_2, week_end,
       a::DECIMAL(38,2) AS revenue, change::DECIMAL(38,2) AS change, round(volume, 6) AS volume_effect, round(price, 6) AS price_effect,
       CASE WHEN q0 = 0 THEN 0.0 ELSE round(change::DOUBLE - volume - price, 6) END AS discount_effect
FROM e
