-- New merchants per activation month and channel and the spend per merchant.
SELECT date_trunc('month', first_payment_date)::DATE AS cohort_month, channel::INTEGER AS channel,
       count(DISTINCT customer_id)::BIGINT AS customers, 10000.0 / count(DISTINCT customer_id) AS cost_per_customer
FROM merchants WHERE first_payment_date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
