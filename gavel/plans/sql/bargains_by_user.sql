WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item)
SELECT u.username, sum(CASE WHEN l.price_at_addition < i.reserve_price THEN 1 ELSE 0 END)::BIGINT AS bargains
FROM lines l JOIN item i USING (item_id)
JOIN (SELECT DISTINCT cart_id, user_id FROM cart) c USING (cart_id)
JOIN (SELECT DISTINCT user_id, username FROM user_account) u USING (user_id)
GROUP BY u.username ORDER BY bargains DESC, u.username
