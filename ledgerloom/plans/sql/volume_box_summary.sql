-- Box-plot numbers of monthly payment volume.
WITH v AS (SELECT total_volume::DOUBLE AS v FROM payments WHERE total_volume IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v),
w AS (
    SELECT min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lw, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS uw
    FROM v, q
)
SELECT q1, med AS median, q3, q3 - q1 AS iqr, lw AS lower_whisker, uw AS upper_whisker,
       (SELECT count(*) FROM v WHERE v < lw OR v > uw)::BIGINT AS outliers
FROM q, w
