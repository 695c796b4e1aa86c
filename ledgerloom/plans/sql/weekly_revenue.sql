-- Weekly shop revenue (weeks end on Sunday), empty weeks as 0.
WITH r AS (
    SELECT CAST(time AS DATE) AS date,
           (coalesce(price_before_discount_includ_vat_eur, 0) * coalesce(num_of_sold_sku_items, 0))::DECIMAL(38,2) AS rb,
           ((coalesce(price_before_discount_includ_vat_eur, 0) - coalesce(discount_value_eur, 0)) * coalesce(num_of_sold_sku_items, 0))::DECIMAL(38,2) AS ra
    FROM retail
),
w AS (
    SELECT (date + CAST(7 - isodow(date) AS INTEGER))::DATE AS week_end, sum(rb)::DECIMAL(38,2) AS rb, sum(ra)::DECIMAL(38,2) AS ra
    FROM r GROUP BY 1
),
cal AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w
)
SELECT cal.week_end, coalesce(w.rb, 0)::DECIMAL(38,2) AS revenue_before_discount,
       coalesce(w.ra, 0)::DECIMAL(38,2) AS revenue_after_discount
FROM cal LEFT JOIN w USING (week_end)
