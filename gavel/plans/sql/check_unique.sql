SELECT DISTINCT 'user_account' AS table_name, 'unique:username' AS rule, coalesce(user_id::VARCHAR, '') AS row_key
FROM (SELECT DISTINCT user_id, username FROM user_account WHERE username IS NOT NULL)
WHERE username IN (SELECT username FROM (SELECT DISTINCT user_id, username FROM user_account WHERE username IS NOT NULL) GROUP BY username HAVING count(*) > 1)
UNION
SELECT DISTINCT 'user_account' AS table_name, 'unique:email' AS rule, coalesce(user_id::VARCHAR, '') AS row_key
FROM (SELECT DISTINCT user_id, email FROM user_account WHERE email IS NOT NULL)
WHERE email IN (SELECT email FROM (SELECT DISTINCT user_id, email FROM user_account WHERE email IS NOT NULL) GROUP BY email HAVING count(*) > 1)
UNION
SELECT DISTINCT 'category' AS table_name, 'unique:category_name' AS rule, coalesce(category_id::VARCHAR, '') AS row_key
FROM (SELECT DISTINCT category_id, category_name FROM category WHERE category_name IS NOT NULL)
WHERE category_name IN (SELECT category_name FROM (SELECT DISTINCT category_id, category_name FROM category WHERE category_name IS NOT NULL) GROUP BY category_name HAVING count(*) > 1)
UNION
SELECT DISTINCT 'discount_code' AS table_name, 'unique:code' AS rule, coalesce(coupon_id::VARCHAR, '') AS row_key
FROM (SELECT DISTINCT coupon_id, code FROM discount_code WHERE code IS NOT NULL)
WHERE code IN (SELECT code FROM (SELECT DISTINCT coupon_id, code FROM discount_code WHERE code IS NOT NULL) GROUP BY code HAVING count(*) > 1)
