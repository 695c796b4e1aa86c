-- Weekly assortment medians scaled within each level-1 category.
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
daily AS (SELECT category_level_1, date, week_end, sum(listed) AS l, sum(skus_sold) AS s FROM prod GROUP BY 1, 2, 3),
wm AS (SELECT category_level_1, week_end, median(l::DOUBLE) AS median_listed, median(s::DOUBLE) AS median_sold FROM daily GROUP BY 1, 2),
span AS (SELECT category_level_1, min(week_end) AS lo, max(week_end) AS hi FROM wm GROUP BY 1),
cal AS (SELECT category_level_1, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_end FROM span),
f AS (SELECT cal.category_level_1, cal.week_end, wm.median_listed, wm.median_sold FROM cal LEFT JOIN wm USING (category_level_1, week_end)),
b AS (SELECT category_level_1, min(median_listed) AS l0, max(median_listed) AS l1, min(median_sold) AS s0, max(median_sold) AS s1 FROM f GROUP BY 1)
SELECT f.category_level_1, f.week_end, f.median_listed, f.median_sold,
       CASE WHEN f.median_listed IS NULL THEN NULL WHEN l1 = l0 THEN 0.0 ELSE (f.median_listed - l0) / (l1 - l0) END AS scaled_listed,
       CASE WHEN f.median_sold IS NULL THEN NULL WHEN s1 = s0 THEN 0.0 ELSE (f.median_sold - s0) / (s1 - s0) END AS scaled_sold
FROM f JOIN b USING (category_level_1)
