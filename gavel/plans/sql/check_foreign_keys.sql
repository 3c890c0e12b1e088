SELECT 'category' AS table_name, 'fk:parent_category_id' AS rule, coalesce(category_id::VARCHAR, '') AS row_key FROM category
WHERE parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
UNION
SELECT 'item' AS table_name, 'fk:seller_id' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'item' AS table_name, 'fk:category_id' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
UNION
SELECT 'cart' AS table_name, 'fk:user_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'cart_item' AS table_name, 'fk:cart_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item
WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM cart WHERE cart_id IS NOT NULL)
UNION
SELECT 'cart_item' AS table_name, 'fk:item_id' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(item_id::VARCHAR, '') AS row_key FROM cart_item
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)
UNION
SELECT 'message' AS table_name, 'fk:sender_id' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message
WHERE sender_id IS NOT NULL AND sender_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'message' AS table_name, 'fk:receiver_id' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message
WHERE receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'bid' AS table_name, 'fk:item_id' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)
UNION
SELECT 'bid' AS table_name, 'fk:bidder_id' AS rule, coalesce(bid_id::VARCHAR, '') AS row_key FROM bid
WHERE bidder_id IS NOT NULL AND bidder_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'discount_code' AS table_name, 'fk:item_id' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)
UNION
SELECT 'customer_order' AS table_name, 'fk:cart_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order
WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM cart WHERE cart_id IS NOT NULL)
UNION
SELECT 'customer_order' AS table_name, 'fk:buyer_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order
WHERE buyer_id IS NOT NULL AND buyer_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'customer_order' AS table_name, 'fk:coupon_id' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order
WHERE coupon_id IS NOT NULL AND coupon_id NOT IN (SELECT coupon_id FROM discount_code WHERE coupon_id IS NOT NULL)
UNION
SELECT 'payment_transaction' AS table_name, 'fk:order_id' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_order WHERE order_id IS NOT NULL)
UNION
SELECT 'shipping' AS table_name, 'fk:order_id' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM customer_order WHERE order_id IS NOT NULL)
UNION
SELECT 'viewed_items' AS table_name, 'fk:user_id' AS rule, coalesce(viewed_item_id::VARCHAR, '') AS row_key FROM viewed_items
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'viewed_items' AS table_name, 'fk:item_id' AS rule, coalesce(viewed_item_id::VARCHAR, '') AS row_key FROM viewed_items
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)
