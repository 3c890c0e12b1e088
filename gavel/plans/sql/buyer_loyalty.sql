WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
o AS (SELECT DISTINCT order_id, cart_id, buyer_id FROM customer_order),
j AS (SELECT o.buyer_id, l.* FROM o JOIN lines l USING (cart_id))
SELECT buyer_id, count(DISTINCT item_id)::BIGINT AS unique_items, sum(desired_quantity)::BIGINT AS total_units,
  (round(sum(desired_quantity * price_at_addition), -5) / 1000000)::DECIMAL(38,1) AS total_rials_mn
FROM j GROUP BY buyer_id ORDER BY total_units DESC, buyer_id
