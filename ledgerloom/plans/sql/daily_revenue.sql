-- Shop revenue per day before and after discounts.
WITH r AS (
    SELECT CAST(time AS DATE) AS date,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_0,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_1,
           coalesce(price_before_discount_includ_vat_eur, 0) AS price, coalesce(discount_value_eur, 0) AS discount,
           coalesce(item_cogs_net_vat_eur, 0) AS cogs, coalesce(num_of_sold_sku_items, 0) AS sold,
           coalesce(waste_num_of_items, 0) AS waste
    FROM retail
)
SELECT date, sum((price * sold)::DECIMAL(38,2))::DECIMAL(38,2) AS revenue_before_discount,
       sum(((price - discount) * sold)::DECIMAL(38,2))::DECIMAL(38,2) AS revenue_after_discount
FROM r GROUP BY 1
