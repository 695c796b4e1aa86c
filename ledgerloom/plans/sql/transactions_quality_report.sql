-- Count of each known defect in the raw payment feed.
WITH j AS (
    SELECT t.*, m.customer_id IS NOT NULL AS known, m.first_payment_date, pm.payment_method_id IS NOT NULL AS priced
    FROM transactions t
    LEFT JOIN merchants m ON m.customer_id = t.customer_id
    LEFT JOIN payment_methods pm ON pm.payment_method_id = t.payment_method_id
),
r AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE total_volume < 0) AS negative_volume,
           count(*) FILTER (WHERE total_volume < 1) AS volume_below_1,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT known) AS unknown_customer,
           count(*) FILTER (WHERE payment_method_id IS NULL) AS null_method,
           count(*) FILTER (WHERE payment_method_id IS NOT NULL AND NOT priced) AS unpriced_method,
           count(*) FILTER (WHERE payment_date < first_payment_date) AS before_activation,
           count(*) FILTER (WHERE received_at >= (payment_date + 1)::TIMESTAMP) AS late_arrival
    FROM j
),
dr AS (SELECT DISTINCT * FROM transactions),
x AS (
    SELECT (SELECT count(*) FROM dr) AS distinct_rows,
           (SELECT count(*) FROM (SELECT payment_id FROM dr GROUP BY 1 HAVING count(*) > 1)) AS resent
)
SELECT k AS "check", v::BIGINT AS n FROM (
    SELECT 'rows' AS k, rows AS v FROM r
    UNION ALL SELECT 'exact_repeats', rows - distinct_rows FROM r, x
    UNION ALL SELECT 'resent_payments', resent FROM x
    UNION ALL SELECT 'negative_volume', negative_volume FROM r
    UNION ALL SELECT 'volume_below_1', volume_below_1 FROM r
    UNION ALL SELECT 'null_customer', null_customer FROM r
    UNION ALL SELECT 'unknown_customer', unknown_customer FROM r
    UNION ALL SELECT 'null_method', null_method FROM r
    UNION ALL SELECT 'unpriced_method', unpriced_method FROM r
    UNION ALL SELECT 'before_activation', before_activation FROM r
    UNION ALL SELECT 'late_arrival', late_arrival FROM r
)
