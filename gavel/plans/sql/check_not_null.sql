SELECT 'user_account' AS table_name, 'not_null:user_id' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE user_id IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:username' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE username IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:email' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE email IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:password_hash' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE password_hash IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:first_name' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE first_name IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:last_name' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE last_name IS NULL
UNION
SELECT 'user_account' AS table_name, 'not_null:registration_date' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE registration_date IS NULL
UNION
SELECT 'category' AS table_name, 'not_null:category_id' AS rule, coalesce(category_id::VARCHAR, '') AS row_key FROM category WHERE category_id IS NULL
UNION
SELECT 'category' AS table_name, 'not_null:category_name' AS rule, coalesce(category_id::VARCHAR, '') AS row_key FROM category WHERE category_name IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:item_id' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE item_id IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:seller_id' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE seller_id IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:condition' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE condition IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:start_price' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE start_price IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:current_price' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE current_price IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:start_time' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE start_time IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:end_time' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE end_time IS NULL
UNION
SELECT 'item' AS table_name, 'not_null:status' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE status IS NULL
UNION
SELECT 'cart' AS table_name, 'not_null:cart_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE cart_id IS NULL
UNION
SELECT 'cart' AS table_name, 'not_null:user_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE user_id IS NULL
UNION
SELECT 'cart' AS table_name, 'not_null:status' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE status IS NULL
UNION
SELECT 'cart' AS table_name, 'not_null:created_at' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE created_at IS NULL
UNION
SELECT 'cart' AS table_name, 'not_null:updated_at' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE updated_at IS NULL
UNION
SELECT 'cart_item' AS table_name, 'not_null:cart_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE cart_id IS NULL
UNION
SELECT 'cart_item' AS table_name, 'not_null:item_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE item_id IS NULL
UNION
SELECT 'cart_item' AS table_name, 'not_null:added_at' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE added_at IS NULL
UNION
SELECT 'cart_item' AS table_name, 'not_null:desired_quantity' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE desired_quantity IS NULL
UNION
SELECT 'cart_item' AS table_name, 'not_null:price_at_addition' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item WHERE price_at_addition IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:message_id' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE message_id IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:sender_id' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE sender_id IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:receiver_id' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE receiver_id IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:message_content' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE message_content IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:sent_time' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE sent_time IS NULL
UNION
SELECT 'message' AS table_name, 'not_null:message_status' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE message_status IS NULL
UNION
SELECT 'bid' AS table_name, 'not_null:bid_id' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE bid_id IS NULL
UNION
SELECT 'bid' AS table_name, 'not_null:item_id' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE item_id IS NULL
UNION
SELECT 'bid' AS table_name, 'not_null:bidder_id' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE bidder_id IS NULL
UNION
SELECT 'bid' AS table_name, 'not_null:bid_amount' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE bid_amount IS NULL
UNION
SELECT 'bid' AS table_name, 'not_null:bid_time' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid WHERE bid_time IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:coupon_id' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE coupon_id IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:code' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE code IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:discount_type' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE discount_type IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:discount_value' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE discount_value IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:usage_count' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE usage_count IS NULL
UNION
SELECT 'discount_code' AS table_name, 'not_null:usage_limit' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE usage_limit IS NULL
UNION
SELECT 'customer_order' AS table_name, 'not_null:order_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE order_id IS NULL
UNION
SELECT 'customer_order' AS table_name, 'not_null:cart_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE cart_id IS NULL
UNION
SELECT 'customer_order' AS table_name, 'not_null:buyer_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE buyer_id IS NULL
UNION
SELECT 'customer_order' AS table_name, 'not_null:order_date' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE order_date IS NULL
UNION
SELECT 'customer_order' AS table_name, 'not_null:order_status' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE order_status IS NULL
UNION
SELECT 'payment_transaction' AS table_name, 'not_null:payment_id' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE payment_id IS NULL
UNION
SELECT 'payment_transaction' AS table_name, 'not_null:order_id' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE order_id IS NULL
UNION
SELECT 'payment_transaction' AS table_name, 'not_null:amount' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE amount IS NULL
UNION
SELECT 'payment_transaction' AS table_name, 'not_null:payment_date' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE payment_date IS NULL
UNION
SELECT 'payment_transaction' AS table_name, 'not_null:payment_status' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE payment_status IS NULL
UNION
SELECT 'shipping' AS table_name, 'not_null:shipping_id' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE shipping_id IS NULL
UNION
SELECT 'shipping' AS table_name, 'not_null:order_id' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE order_id IS NULL
UNION
SELECT 'shipping' AS table_name, 'not_null:shipping_address_id' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE shipping_address_id IS NULL
UNION
SELECT 'shipping' AS table_name, 'not_null:shipping_status' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE shipping_status IS NULL
UNION
SELECT 'viewed_items' AS table_name, 'not_null:viewed_item_id' AS rule, coalesce(viewed_item_id::VARCHAR, '') AS row_key FROM viewed_items WHERE viewed_item_id IS NULL
UNION
SELECT 'viewed_items' AS table_name, 'not_null:user_id' AS rule, coalesce(viewed_item_id::VARCHAR, '') AS row_key FROM viewed_items WHERE user_id IS NULL
UNION
SELECT 'viewed_items' AS table_name, 'not_null:save_date' AS rule, coalesce(viewed_item_id::VARCHAR, '') AS row_key FROM viewed_items WHERE save_date IS NULL
