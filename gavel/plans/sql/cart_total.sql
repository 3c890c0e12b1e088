WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item)
SELECT cart_id, sum(desired_quantity * price_at_addition)::DECIMAL(38,2) AS cart_total
FROM lines WHERE cart_id = 1 AND cart_id IN (SELECT cart_id FROM cart) GROUP BY cart_id
