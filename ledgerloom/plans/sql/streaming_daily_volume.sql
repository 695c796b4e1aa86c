-- Daily totals per method over on-time rows (received before midnight ending the third day after the payment day).
WITH ot AS (SELECT * FROM transactions WHERE received_at < (payment_date + 4)::TIMESTAMP),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM ot) WHERE rn = 1)
SELECT payment_date, payment_method_id::INTEGER AS payment_method_id, count(*)::BIGINT AS payments,
       sum(total_volume)::DECIMAL(20,2) AS volume
FROM l GROUP BY 1, 2
