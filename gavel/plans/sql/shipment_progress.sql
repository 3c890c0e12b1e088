SELECT order_id,
  count(*) FILTER (WHERE shipping_status = 'delivered')::BIGINT AS delivered,
  count(*) FILTER (WHERE shipping_status IS DISTINCT FROM 'delivered')::BIGINT AS in_flight
FROM shipping WHERE order_id IN (SELECT order_id FROM customer_order) GROUP BY order_id
