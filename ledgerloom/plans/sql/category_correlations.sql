-- Level-1 category pairs whose daily sales correlate above 0.5.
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
prod AS (SELECT * FROM rp WHERE category_level_1 <> 'Save me'),
ds AS (SELECT date, category_level_0, category_level_1, sum(sold) AS sold FROM prod GROUP BY 1, 2, 3),
pairs AS (
    SELECT x.category_level_0, x.category_level_1 AS category_x, y.category_level_1 AS category_y, x.sold AS sx, y.sold AS sy
    FROM ds x JOIN ds y ON x.date = y.date AND x.category_level_0 = y.category_level_0 AND x.category_level_1 < y.category_level_1
),
pr AS (
    SELECT category_level_0, category_x, category_y, count(*)::BIGINT AS days,
           CASE WHEN count(*) < 2 OR var_pop(sx) = 0 OR var_pop(sy) = 0 THEN NULL ELSE corr(sx, sy) END AS r
    FROM pairs GROUP BY 1, 2, 3
),
kept AS (SELECT * FROM pr WHERE r IS NOT NULL AND r > 0.5)
SELECT * FROM kept
