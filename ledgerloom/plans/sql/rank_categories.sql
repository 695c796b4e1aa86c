-- Top-level categories ordered by mean weekly revenue share.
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
wk AS (
    SELECT category_level_0 AS category, week_end, sum(rb)::DECIMAL(38,2) AS revenue_before_discount, sum(ra)::DECIMAL(38,2) AS revenue_after_discount FROM rp GROUP BY 1, 2
),
span AS (SELECT category, min(week_end) AS lo, max(week_end) AS hi FROM wk GROUP BY 1),
cal AS (SELECT category, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_end FROM span),
tot AS (SELECT week_end, sum(rb)::DECIMAL(38,2) AS t1, sum(ra)::DECIMAL(38,2) AS t2 FROM rp GROUP BY 1),
filled AS (
    SELECT cal.category, cal.week_end, coalesce(wk.revenue_before_discount, 0)::DECIMAL(38,2) AS revenue_before_discount, coalesce(wk.revenue_after_discount, 0)::DECIMAL(38,2) AS revenue_after_discount
    FROM cal LEFT JOIN wk USING (category, week_end)
),
weekly AS (SELECT f.category, f.week_end, f.revenue_before_discount, f.revenue_after_discount, tot.t1 AS revenue_before_discount_total, tot.t2 AS revenue_after_discount_total,
       100.0 * f.revenue_before_discount::DOUBLE / nullif(tot.t1::DOUBLE, 0) AS revenue_before_discount_pct,
       100.0 * f.revenue_after_discount::DOUBLE / nullif(tot.t2::DOUBLE, 0) AS revenue_after_discount_pct,
       weekofyear(f.week_end)::INTEGER AS iso_week
FROM filled f LEFT JOIN tot USING (week_end)),
sc AS (SELECT category, avg((revenue_before_discount_pct + revenue_after_discount_pct) / 2) AS score FROM weekly GROUP BY 1)
SELECT category, score, row_number() OVER (ORDER BY score DESC NULLS LAST, category)::INTEGER AS rank FROM sc
