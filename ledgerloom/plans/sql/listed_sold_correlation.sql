-- Correlation of weekly median listed and sold SKUs.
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
daily AS (SELECT date, week_end, sum(listed) AS l, sum(skus_sold) AS s FROM prod GROUP BY 1, 2),
wm AS (SELECT week_end, median(l::DOUBLE) AS median_listed, median(s::DOUBLE) AS median_sold FROM daily GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM wm),
wam AS (SELECT cal.week_end, wm.median_listed, wm.median_sold FROM cal LEFT JOIN wm USING (week_end)),
b AS (SELECT * FROM wam WHERE median_listed IS NOT NULL AND median_sold IS NOT NULL)
SELECT count(*)::BIGINT AS weeks,
       CASE WHEN count(*) < 2 OR var_pop(median_listed) = 0 OR var_pop(median_sold) = 0 THEN NULL
            ELSE corr(median_listed, median_sold) END AS r
FROM b
