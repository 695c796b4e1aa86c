-- Days without rows inside each data set's range.
WITH days AS (
    SELECT 'retail' AS source, CAST(time AS DATE) AS day FROM retail
    UNION ALL
    SELECT 'deliveries', CAST(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) AS DATE)
    FROM deliveries
),
d AS (SELECT * FROM days WHERE day IS NOT NULL),
cal AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS missing_day FROM d GROUP BY 1
)
SELECT source, missing_day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.source = cal.source AND d.day = cal.missing_day)
