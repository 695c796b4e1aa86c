-- Summary statistics of monthly transactions and volume.
WITH cells AS (
    SELECT 'total_transactions' AS column_name, total_transactions::DOUBLE AS x FROM payments
    UNION ALL SELECT 'total_volume', total_volume::DOUBLE FROM payments
)
SELECT column_name, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM cells GROUP BY 1
