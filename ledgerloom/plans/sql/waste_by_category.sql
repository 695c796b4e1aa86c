-- Wasted items and waste cost per level-1 product category, costliest first.
WITH r AS (
    SELECT CAST(time AS DATE) AS date,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_0,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_1,
           coalesce(price_before_discount_includ_vat_eur, 0) AS price, coalesce(discount_value_eur, 0) AS discount,
           coalesce(item_cogs_net_vat_eur, 0) AS cogs, coalesce(num_of_sold_sku_items, 0) AS sold,
           coalesce(waste_num_of_items, 0) AS waste
    FROM retail
),
g AS (
    SELECT category_level_1, sum(waste)::BIGINT AS wasted_items, sum((waste * cogs)::DECIMAL(38,2))::DECIMAL(38,2) AS waste_cost
    FROM r WHERE category_level_1 <> 'Save me' GROUP BY 1
)
SELECT category_level_1, wasted_items, waste_cost,
       row_number() OVER (ORDER BY waste_cost DESC, category_level_1)::INTEGER AS rank
FROM g
