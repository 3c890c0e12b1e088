SELECT 'user_account' AS table_name, coalesce(user_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM user_account GROUP BY ALL) GROUP BY user_id HAVING sum(c) > 1
UNION ALL
SELECT 'category' AS table_name, coalesce(category_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM category GROUP BY ALL) GROUP BY category_id HAVING sum(c) > 1
UNION ALL
SELECT 'item' AS table_name, coalesce(item_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM item GROUP BY ALL) GROUP BY item_id HAVING sum(c) > 1
UNION ALL
SELECT 'cart' AS table_name, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM cart GROUP BY ALL) GROUP BY cart_id, updated_at HAVING sum(c) > 1
UNION ALL
SELECT 'cart_item' AS table_name, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM cart_item GROUP BY ALL) GROUP BY cart_id, item_id HAVING sum(c) > 1
UNION ALL
SELECT 'message' AS table_name, coalesce(message_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM message GROUP BY ALL) GROUP BY message_id HAVING sum(c) > 1
UNION ALL
SELECT 'bid' AS table_name, coalesce(bid_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM bid GROUP BY ALL) GROUP BY bid_id HAVING sum(c) > 1
UNION ALL
SELECT 'discount_code' AS table_name, coalesce(coupon_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM discount_code GROUP BY ALL) GROUP BY coupon_id HAVING sum(c) > 1
UNION ALL
SELECT 'customer_order' AS table_name, coalesce(order_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM customer_order GROUP BY ALL) GROUP BY order_id HAVING sum(c) > 1
UNION ALL
SELECT 'payment_transaction' AS table_name, coalesce(payment_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM payment_transaction GROUP BY ALL) GROUP BY payment_id HAVING sum(c) > 1
UNION ALL
SELECT 'shipping' AS table_name, coalesce(shipping_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM shipping GROUP BY ALL) GROUP BY shipping_id HAVING sum(c) > 1
UNION ALL
SELECT 'viewed_items' AS table_name, coalesce(viewed_item_id::VARCHAR, '') AS row_key, sum(c)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM viewed_items GROUP BY ALL) GROUP BY viewed_item_id HAVING sum(c) > 1
