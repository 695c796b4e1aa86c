-- Payments around each contract start, counted contract by contract.
WITH tx AS (
    SELECT payment_id, customer_id, payment_date, payment_method_id, total_volume, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) AS rn FROM transactions)
    WHERE rn = 1
),
c AS (
    SELECT customer_id, custom_pricing_id, payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at,
           fixed_rate, variable_rate
    FROM (SELECT DISTINCT * FROM custom_pricing)
),
d AS (
    SELECT payment_method_id, starts_at, coalesce(ends_at, current_date) AS ends_at, fixed_rate, variable_rate
    FROM default_pricing
),
k AS (
    SELECT DISTINCT c.custom_pricing_id, c.customer_id, c.payment_method_id, c.starts_at AS s
    FROM c WHERE c.starts_at - 90 >= (SELECT min(payment_date) FROM tx) AND c.starts_at + 89 <= (SELECT max(payment_date) FROM tx)
),
own AS (
    SELECT k.*, count(*) FILTER (WHERE payment_date < s) AS n, sum(total_volume) FILTER (WHERE payment_date < s) AS volume,
           count(*) FILTER (WHERE payment_date BETWEEN s - 90 AND s - 1) AS before,
           count(*) FILTER (WHERE payment_date BETWEEN s AND s + 89) AS after
    FROM k JOIN tx USING (customer_id, payment_method_id) GROUP BY ALL HAVING min(payment_date) < s - 90
),
others AS (
    SELECT customer_id, payment_method_id, payment_date, min(payment_date) OVER (PARTITION BY customer_id, payment_method_id) AS first_paid
    FROM tx WHERE customer_id IS NOT NULL AND NOT EXISTS (
        FROM c WHERE c.customer_id = tx.customer_id AND c.payment_method_id = tx.payment_method_id)
),
around AS (
    SELECT t.payment_method_id, s, count(*) FILTER (WHERE payment_date < s) AS m1, count(*) FILTER (WHERE payment_date >= s) AS m2
    FROM (SELECT DISTINCT payment_method_id, s FROM k) t
    JOIN others o ON o.payment_method_id = t.payment_method_id AND first_paid < s - 90 AND payment_date BETWEEN s - 90 AND s + 89
    GROUP BY 1, 2
),
-- Fees of all earlier payments at the rates of the start day and of the day before.
dated AS (SELECT own.*, unnest([s, s - 1]) AS day FROM own),
priced AS (
    SELECT e.custom_pricing_id, e.day = e.s AS is_new,
           coalesce(c.fixed_rate, d.fixed_rate, 0) * e.n + coalesce(c.variable_rate, d.variable_rate, 0) * e.volume AS fee
    FROM dated e
    LEFT JOIN c ON c.customer_id = e.customer_id AND c.payment_method_id = e.payment_method_id AND e.day BETWEEN c.starts_at AND c.ends_at
    LEFT JOIN d ON d.payment_method_id = e.payment_method_id AND e.day BETWEEN d.starts_at AND d.ends_at
    QUALIFY row_number() OVER (PARTITION BY e.custom_pricing_id, e.day
                ORDER BY c.starts_at DESC NULLS LAST, c.custom_pricing_id DESC NULLS LAST, d.starts_at DESC NULLS LAST,
                         d.ends_at DESC NULLS LAST, d.fixed_rate DESC NULLS LAST, d.variable_rate DESC NULLS LAST) = 1
),
fees AS (SELECT custom_pricing_id, max(fee) FILTER (WHERE is_new) - max(fee) FILTER (WHERE NOT is_new) AS rise FROM priced GROUP BY 1),
found AS (
    SELECT own.payment_method_id, CASE WHEN rise > 0 THEN 'higher' WHEN rise < 0 THEN 'lower' ELSE 'same' END AS price,
           count(*) AS contracts, sum(before)::BIGINT AS payments_before, sum(after)::BIGINT AS payments_after, sum(before * m2 / m1) AS expected
    FROM own JOIN fees USING (custom_pricing_id) JOIN around USING (payment_method_id, s) WHERE m1 > 0 GROUP BY 1, 2
)
SELECT payment_method_id::INTEGER AS payment_method_id, price, contracts, payments_before, payments_after, expected,
       round(100 * (payments_after / nullif(expected, 0) - 1), 6) AS effect
FROM found
