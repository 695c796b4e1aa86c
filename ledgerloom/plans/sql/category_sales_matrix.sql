-- Daily items sold per date and level-0 category, one column per level-1 product category.
WITH r AS (
    SELECT CAST(time AS DATE) AS date, upper(left(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_0, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS category_level_0,
           upper(left(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(category_level_1, ''), '[^A-Za-z0-9_\s]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS c1, coalesce(num_of_sold_sku_items, 0) AS sold
    FROM retail
),
ds AS (
    SELECT date, category_level_0, CASE WHEN c1 = '' THEN '(blank)' ELSE c1 END AS category_level_1, sum(sold)::BIGINT AS sold
    FROM r WHERE c1 <> 'Save me' GROUP BY 1, 2, 3
)
PIVOT ds ON category_level_1 USING first(sold) GROUP BY date, category_level_0
