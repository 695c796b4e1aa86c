-- Commission of every raw monthly payments row; NULL for unpriced methods.
SELECT p.customer_id::BIGINT AS customer_id, p.payment_month, p.payment_method_id::INTEGER AS payment_method_id,
       p.total_transactions::BIGINT AS total_transactions, p.total_volume::DECIMAL(18,2) AS total_volume,
       (p.total_transactions * r.fixed_rate)::DOUBLE AS fixed_commission,
       (p.total_volume * r.variable_rate)::DOUBLE AS variable_commission,
       (p.total_transactions * r.fixed_rate + p.total_volume * r.variable_rate)::DOUBLE AS total_commission
FROM payments p LEFT JOIN payment_methods r ON r.payment_method_id = p.payment_method_id
