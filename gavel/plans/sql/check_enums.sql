SELECT 'item' AS table_name, 'enum:condition' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE condition NOT IN ('new', 'used', 'refurbished', 'other')
UNION
SELECT 'item' AS table_name, 'enum:status' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE status NOT IN ('draft', 'active', 'ended', 'sold', 'cancelled')
UNION
SELECT 'payment_transaction' AS table_name, 'enum:payment_status' AS rule, coalesce(payment_id::VARCHAR, '') AS row_key FROM payment_transaction WHERE payment_status NOT IN ('pending', 'paid', 'refunded', 'cancelled')
UNION
SELECT 'shipping' AS table_name, 'enum:shipping_status' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE shipping_status NOT IN ('pending', 'shipped', 'delivered', 'returned')
UNION
SELECT 'customer_order' AS table_name, 'enum:order_status' AS rule, coalesce(order_id::VARCHAR, '') AS row_key FROM customer_order WHERE order_status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
UNION
SELECT 'discount_code' AS table_name, 'enum:discount_type' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE discount_type NOT IN ('percentage', 'fixed')
UNION
SELECT 'message' AS table_name, 'enum:message_status' AS rule, coalesce(message_id::VARCHAR, '') AS row_key FROM message WHERE message_status NOT IN ('sent', 'delivered', 'seen')
UNION
SELECT 'cart' AS table_name, 'enum:status' AS rule, coalesce(cart_id::VARCHAR, '') || '|' || coalesce(epoch_us(updated_at)::VARCHAR, '') AS row_key FROM cart WHERE status NOT IN ('active', 'ordered', 'cancelled')
