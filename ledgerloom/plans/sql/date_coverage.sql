-- First and last day per data set and whether every day between has rows.
WITH days AS (
    SELECT 'retail' AS source, CAST(time AS DATE) AS day FROM retail
    UNION ALL
    SELECT 'deliveries', CAST(coalesce(try_strptime(created_date, '%Y-%m-%d %H:%M:%S'), try_strptime(created_date, '%d.%m.%Y %H:%M')) AS DATE)
    FROM deliveries
),
d AS (SELECT * FROM days WHERE day IS NOT NULL)
SELECT source, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS days_with_data,
       count(DISTINCT day) = max(day) - min(day) + 1 AS complete
FROM d GROUP BY 1
