-- Twenty equal-width bins of merchant activation dates.
WITH d AS (SELECT first_payment_date AS d FROM merchants WHERE first_payment_date IS NOT NULL),
b AS (SELECT min(d) AS lo, (max(d) - min(d))::BIGINT AS span FROM d),
c AS (
    SELECT CASE WHEN span = 0 THEN 1 ELSE least((((d - lo)::BIGINT * 20) // span) + 1, 20) END AS bin, count(*) AS n
    FROM d, b GROUP BY 1
)
SELECT g.bin::INTEGER AS bin,
       CAST(lo AS TIMESTAMP) + to_microseconds(((g.bin - 1) * span * 86400000000) // 20) AS lo,
       CAST(lo AS TIMESTAMP) + to_microseconds((g.bin * span * 86400000000) // 20) AS hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM (SELECT unnest(range(1, 21))::BIGINT AS bin) g CROSS JOIN b LEFT JOIN c USING (bin)
