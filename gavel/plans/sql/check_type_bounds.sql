SELECT 'user_account' AS table_name, 'length:username' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(username) > 50
UNION
SELECT 'user_account' AS table_name, 'length:email' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(email) > 120
UNION
SELECT 'user_account' AS table_name, 'length:password_hash' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(password_hash) > 255
UNION
SELECT 'user_account' AS table_name, 'length:first_name' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(first_name) > 50
UNION
SELECT 'user_account' AS table_name, 'length:last_name' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(last_name) > 50
UNION
SELECT 'user_account' AS table_name, 'length:phone' AS rule, coalesce(user_id::VARCHAR, '') AS row_key FROM user_account WHERE length(phone) > 25
UNION
SELECT 'category' AS table_name, 'length:category_name' AS rule, coalesce(category_id::VARCHAR, '') AS row_key FROM category WHERE length(category_name) > 120
UNION
SELECT 'item' AS table_name, 'length:title' AS rule, coalesce(item_id::VARCHAR, '') AS row_key FROM item WHERE length(title) > 200
UNION
SELECT 'discount_code' AS table_name, 'length:code' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key FROM discount_code WHERE length(code) > 80
UNION
SELECT 'shipping' AS table_name, 'length:shipping_method' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE length(shipping_method) > 60
UNION
SELECT 'shipping' AS table_name, 'length:tracking_number' AS rule, coalesce(shipping_id::VARCHAR, '') AS row_key FROM shipping WHERE length(tracking_number) > 120
