SELECT 'user_account' AS table_name, (SELECT count(*) FROM user_account)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (user_id IS NULL OR username IS NULL OR coalesce(length(username) > 50, false) OR email IS NULL OR coalesce(length(email) > 120, false) OR password_hash IS NULL OR coalesce(length(password_hash) > 255, false) OR first_name IS NULL OR coalesce(length(first_name) > 50, false) OR last_name IS NULL OR coalesce(length(last_name) > 50, false) OR coalesce(length(phone) > 25, false) OR registration_date IS NULL OR coalesce(NOT (rating BETWEEN 0 AND 5), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE user_id IS NULL OR username IS NULL OR coalesce(length(username) > 50, false) OR email IS NULL OR coalesce(length(email) > 120, false) OR password_hash IS NULL OR coalesce(length(password_hash) > 255, false) OR first_name IS NULL OR coalesce(length(first_name) > 50, false) OR last_name IS NULL OR coalesce(length(last_name) > 50, false) OR coalesce(length(phone) > 25, false) OR registration_date IS NULL OR coalesce(NOT (rating BETWEEN 0 AND 5), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM user_account)
UNION ALL
SELECT 'category' AS table_name, (SELECT count(*) FROM category)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (category_id IS NULL OR category_name IS NULL OR coalesce(length(category_name) > 120, false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE category_id IS NULL OR category_name IS NULL OR coalesce(length(category_name) > 120, false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM category)
UNION ALL
SELECT 'item' AS table_name, (SELECT count(*) FROM item)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (item_id IS NULL OR seller_id IS NULL OR coalesce(length(title) > 200, false) OR condition IS NULL OR start_price IS NULL OR current_price IS NULL OR start_time IS NULL OR end_time IS NULL OR status IS NULL OR coalesce(condition NOT IN ('new', 'used', 'refurbished', 'other'), false) OR coalesce(status NOT IN ('draft', 'active', 'ended', 'sold', 'cancelled'), false) OR coalesce(NOT (start_price > 0), false) OR coalesce(NOT (reserve_price >= start_price), false) OR coalesce(NOT (end_time > start_time), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE item_id IS NULL OR seller_id IS NULL OR coalesce(length(title) > 200, false) OR condition IS NULL OR start_price IS NULL OR current_price IS NULL OR start_time IS NULL OR end_time IS NULL OR status IS NULL OR coalesce(condition NOT IN ('new', 'used', 'refurbished', 'other'), false) OR coalesce(status NOT IN ('draft', 'active', 'ended', 'sold', 'cancelled'), false) OR coalesce(NOT (start_price > 0), false) OR coalesce(NOT (reserve_price >= start_price), false) OR coalesce(NOT (end_time > start_time), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM item)
UNION ALL
SELECT 'cart' AS table_name, (SELECT count(*) FROM cart)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (cart_id IS NULL OR user_id IS NULL OR status IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce(status NOT IN ('active', 'ordered', 'cancelled'), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE cart_id IS NULL OR user_id IS NULL OR status IS NULL OR created_at IS NULL OR updated_at IS NULL OR coalesce(status NOT IN ('active', 'ordered', 'cancelled'), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM cart)
UNION ALL
SELECT 'cart_item' AS table_name, (SELECT count(*) FROM cart_item)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (cart_id IS NULL OR item_id IS NULL OR added_at IS NULL OR desired_quantity IS NULL OR price_at_addition IS NULL OR coalesce(NOT (desired_quantity > 0), false) OR coalesce(NOT (price_at_addition >= 0), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE cart_id IS NULL OR item_id IS NULL OR added_at IS NULL OR desired_quantity IS NULL OR price_at_addition IS NULL OR coalesce(NOT (desired_quantity > 0), false) OR coalesce(NOT (price_at_addition >= 0), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM cart_item)
UNION ALL
SELECT 'message' AS table_name, (SELECT count(*) FROM message)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (message_id IS NULL OR sender_id IS NULL OR receiver_id IS NULL OR message_content IS NULL OR sent_time IS NULL OR message_status IS NULL OR coalesce(message_status NOT IN ('sent', 'delivered', 'seen'), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE message_id IS NULL OR sender_id IS NULL OR receiver_id IS NULL OR message_content IS NULL OR sent_time IS NULL OR message_status IS NULL OR coalesce(message_status NOT IN ('sent', 'delivered', 'seen'), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM message)
UNION ALL
SELECT 'bid' AS table_name, (SELECT count(*) FROM bid)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (bid_id IS NULL OR item_id IS NULL OR bidder_id IS NULL OR bid_amount IS NULL OR bid_time IS NULL OR coalesce(NOT (bid_amount > 0), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE bid_id IS NULL OR item_id IS NULL OR bidder_id IS NULL OR bid_amount IS NULL OR bid_time IS NULL OR coalesce(NOT (bid_amount > 0), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM bid)
UNION ALL
SELECT 'discount_code' AS table_name, (SELECT count(*) FROM discount_code)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (coupon_id IS NULL OR code IS NULL OR coalesce(length(code) > 80, false) OR discount_type IS NULL OR discount_value IS NULL OR usage_count IS NULL OR usage_limit IS NULL OR coalesce(discount_type NOT IN ('percentage', 'fixed'), false) OR coalesce(NOT (discount_value > 0), false) OR coalesce(NOT (usage_count >= 0), false) OR coalesce(NOT (usage_limit > 0), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE coupon_id IS NULL OR code IS NULL OR coalesce(length(code) > 80, false) OR discount_type IS NULL OR discount_value IS NULL OR usage_count IS NULL OR usage_limit IS NULL OR coalesce(discount_type NOT IN ('percentage', 'fixed'), false) OR coalesce(NOT (discount_value > 0), false) OR coalesce(NOT (usage_count >= 0), false) OR coalesce(NOT (usage_limit > 0), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM discount_code)
UNION ALL
SELECT 'customer_order' AS table_name, (SELECT count(*) FROM customer_order)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (order_id IS NULL OR cart_id IS NULL OR buyer_id IS NULL OR order_date IS NULL OR order_status IS NULL OR coalesce(order_status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE order_id IS NULL OR cart_id IS NULL OR buyer_id IS NULL OR order_date IS NULL OR order_status IS NULL OR coalesce(order_status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM customer_order)
UNION ALL
SELECT 'payment_transaction' AS table_name, (SELECT count(*) FROM payment_transaction)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (payment_id IS NULL OR order_id IS NULL OR amount IS NULL OR payment_date IS NULL OR payment_status IS NULL OR coalesce(payment_status NOT IN ('pending', 'paid', 'refunded', 'cancelled'), false) OR coalesce(NOT (amount > 0), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE payment_id IS NULL OR order_id IS NULL OR amount IS NULL OR payment_date IS NULL OR payment_status IS NULL OR coalesce(payment_status NOT IN ('pending', 'paid', 'refunded', 'cancelled'), false) OR coalesce(NOT (amount > 0), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM payment_transaction)
UNION ALL
SELECT 'shipping' AS table_name, (SELECT count(*) FROM shipping)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (shipping_id IS NULL OR order_id IS NULL OR shipping_address_id IS NULL OR coalesce(length(shipping_method) > 60, false) OR coalesce(length(tracking_number) > 120, false) OR shipping_status IS NULL OR coalesce(shipping_status NOT IN ('pending', 'shipped', 'delivered', 'returned'), false) OR coalesce(NOT (shipping_cost >= 0), false)))::BIGINT AS rows_kept, count(*) FILTER (WHERE shipping_id IS NULL OR order_id IS NULL OR shipping_address_id IS NULL OR coalesce(length(shipping_method) > 60, false) OR coalesce(length(tracking_number) > 120, false) OR shipping_status IS NULL OR coalesce(shipping_status NOT IN ('pending', 'shipped', 'delivered', 'returned'), false) OR coalesce(NOT (shipping_cost >= 0), false))::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM shipping)
UNION ALL
SELECT 'viewed_items' AS table_name, (SELECT count(*) FROM viewed_items)::BIGINT AS rows_read, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE NOT (viewed_item_id IS NULL OR user_id IS NULL OR save_date IS NULL))::BIGINT AS rows_kept, count(*) FILTER (WHERE viewed_item_id IS NULL OR user_id IS NULL OR save_date IS NULL)::BIGINT AS rows_quarantined
FROM (SELECT DISTINCT * FROM viewed_items)
