-- Rows written per loaded table.
SELECT 'merchants' AS table_name, count(*)::BIGINT AS rows_written FROM merchants
UNION ALL SELECT 'transactions', count(*) FROM transactions
UNION ALL SELECT 'custom_pricing', count(*) FROM custom_pricing
UNION ALL SELECT 'default_pricing', count(*) FROM default_pricing
