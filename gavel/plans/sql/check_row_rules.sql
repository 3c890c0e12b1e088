SELECT 'user_account' AS table_name, 'rating_range' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE NOT (rating BETWEEN 0 AND 5)
UNION
SELECT 'item' AS table_name, 'start_price_positive' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE NOT (start_price > 0)
UNION
SELECT 'item' AS table_name, 'reserve_at_least_start' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE NOT (reserve_price >= start_price)
UNION
SELECT 'item' AS table_name, 'end_after_start' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE NOT (end_time > start_time)
UNION
SELECT 'cart_item' AS table_name, 'quantity_positive' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE NOT (desired_quantity > 0)
UNION
SELECT 'cart_item' AS table_name, 'price_not_negative' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE NOT (price_at_addition >= 0)
UNION
SELECT 'bid' AS table_name, 'bid_amount_positive' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE NOT (bid_amount > 0)
UNION
SELECT 'discount_code' AS table_name, 'discount_value_positive' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE NOT (discount_value > 0)
UNION
SELECT 'discount_code' AS table_name, 'usage_count_not_negative' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE NOT (usage_count >= 0)
UNION
SELECT 'discount_code' AS table_name, 'usage_limit_positive' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE NOT (usage_limit > 0)
UNION
SELECT 'payment_transaction' AS table_name, 'amount_positive' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE NOT (amount > 0)
UNION
SELECT 'shipping' AS table_name, 'shipping_cost_not_negative' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE NOT (shipping_cost >= 0)
