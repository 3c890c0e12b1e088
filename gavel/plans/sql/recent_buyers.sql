SELECT buyer_id, count(DISTINCT order_id)::BIGINT AS orders_last_30d FROM customer_order
WHERE order_date > TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY buyer_id ORDER BY orders_last_30d DESC, buyer_id
