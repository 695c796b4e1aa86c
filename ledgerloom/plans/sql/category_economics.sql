-- Revenue, profit and waste per level-1 product category.
WITH r AS (
    SELECT CAST(time AS DATE) AS date,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_0,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_1,
           coalesce(price_before_discount_includ_vat_eur, 0) AS price, coalesce(discount_value_eur, 0) AS discount,
           coalesce(item_cogs_net_vat_eur, 0) AS cogs, coalesce(num_of_sold_sku_items, 0) AS sold,
           coalesce(waste_num_of_items, 0) AS waste
    FROM retail
),
e AS (
    SELECT category_level_0, category_level_1, sold, waste,
           ((price - discount) * sold)::DECIMAL(38,2) AS rad,
           (((price - discount) * sold)::DECIMAL(38,2) - cogs * sold)::DECIMAL(38,2) AS pbw,
           (waste * cogs)::DECIMAL(38,2) AS wc
    FROM r WHERE category_level_1 <> 'Save me'
),
g AS (
    SELECT category_level_0, category_level_1, sum(sold)::BIGINT AS sold, sum(waste)::BIGINT AS wasted,
           sum(rad)::DECIMAL(38,2) AS revenue_after_discount, sum(pbw)::DECIMAL(38,2) AS profit_before_waste,
           sum(wc)::DECIMAL(38,2) AS waste_cogs, sum((pbw - wc)::DECIMAL(38,2))::DECIMAL(38,2) AS profit_after_waste
    FROM e GROUP BY 1, 2
)
SELECT *, 100.0 * waste_cogs::DOUBLE / nullif((revenue_after_discount - profit_before_waste)::DOUBLE, 0) AS waste_rate
FROM g
