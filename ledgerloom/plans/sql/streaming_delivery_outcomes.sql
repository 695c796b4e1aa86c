-- Order counts per cleaned country and state over the whole log.
SELECT upper(left(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(country, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS country_clean, upper(left(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 1)) || lower(substr(regexp_replace(regexp_replace(coalesce(order_state, ''), '[^A-Za-z0-9_\s.]', '', 'g'), '^\s+|\s+$', '', 'g'), 2)) AS state, count(*)::BIGINT AS orders
FROM deliveries GROUP BY 1, 2
