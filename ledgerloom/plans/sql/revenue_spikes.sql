-- Days whose revenue lies outside 1.5 interquartile ranges of the 28 days with sales before them.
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
s AS (
    SELECT category_level_0, category_level_1, date, sum(ra)::DECIMAL(38,2) AS revenue
    FROM rp GROUP BY GROUPING SETS ((date), (date, category_level_0), (date, category_level_0, category_level_1))
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY category_level_0, category_level_1 ORDER BY date) AS n FROM s),
judged AS (
    SELECT a.category_level_0, a.category_level_1, a.date, a.revenue,
           quantile_cont(b.revenue::DOUBLE, 0.25) AS q1, quantile_cont(b.revenue::DOUBLE, 0.75) AS q3
    FROM numbered a JOIN numbered b
      ON a.category_level_0 IS NOT DISTINCT FROM b.category_level_0 AND a.category_level_1 IS NOT DISTINCT FROM b.category_level_1
     AND b.n BETWEEN a.n - 28 AND a.n - 1
    WHERE a.n > 28 GROUP BY ALL
)
SELECT category_level_0, category_level_1, date, revenue, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM judged WHERE revenue < q1 - 1.5 * (q3 - q1) OR revenue > q3 + 1.5 * (q3 - q1)
