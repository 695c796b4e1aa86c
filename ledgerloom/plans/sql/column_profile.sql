-- Per-column profile of the raw payment feed.
WITH cells AS (
    SELECT 'payment_id' AS column_name, 0 AS pos, CAST(payment_id AS VARCHAR) AS shown, payment_id::DOUBLE AS num FROM transactions
    UNION ALL SELECT 'customer_id', 1, CAST(customer_id AS VARCHAR), customer_id::DOUBLE FROM transactions
    UNION ALL SELECT 'payment_date', 2, CAST(payment_date AS VARCHAR), NULL FROM transactions
    UNION ALL SELECT 'payment_method_id', 3, CAST(payment_method_id AS VARCHAR), payment_method_id::DOUBLE FROM transactions
    UNION ALL SELECT 'total_volume', 4, CAST(total_volume AS VARCHAR), total_volume::DOUBLE FROM transactions
    UNION ALL SELECT 'received_at', 5, strftime(received_at, '%Y-%m-%d %H:%M:%S.%f'), NULL FROM transactions
),
freq AS (SELECT column_name, shown, num, count(*) AS cnt FROM cells GROUP BY 1, 2, 3),
modes AS (
    SELECT column_name, shown AS mode FROM (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, num NULLS LAST, shown) AS rn
        FROM freq WHERE shown IS NOT NULL)
    WHERE rn = 1
),
per AS (
    SELECT column_name, sum(cnt) AS rows, coalesce(sum(cnt) FILTER (WHERE shown IS NULL), 0) AS nulls,
           count(*) FILTER (WHERE shown IS NOT NULL) AS distinct_values,
           avg(num) AS m0
    FROM freq GROUP BY 1
),
stats AS (
    SELECT column_name, avg(num) AS mean, min(num) AS min_value, max(num) AS max_value, stddev_samp(num) AS stddev
    FROM cells WHERE num IS NOT NULL GROUP BY 1
),
meta AS (
    SELECT * FROM (VALUES ('payment_id', 'bigint', true), ('customer_id', 'bigint', true), ('payment_date', 'date', false),
                          ('payment_method_id', 'int', true), ('total_volume', 'decimal(10,2)', true),
                          ('received_at', 'timestamp_ntz', false)) AS t(column_name, data_type, is_numeric)
)
SELECT meta.column_name, data_type, nulls::BIGINT AS nulls, distinct_values::BIGINT AS distinct_values,
       distinct_values::DOUBLE / rows AS distinct_ratio, (rows - distinct_values)::BIGINT AS duplicates,
       rows - distinct_values > 0 AS has_duplicates,
       CASE WHEN meta.column_name = 'received_at' THEN left(mode, 19) ELSE mode END AS mode,
       is_numeric, mean, min_value, max_value, stddev
FROM meta JOIN per USING (column_name) LEFT JOIN modes USING (column_name) LEFT JOIN stats USING (column_name)
