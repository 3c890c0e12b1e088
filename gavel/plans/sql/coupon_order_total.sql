WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
goods AS (SELECT cart_id, sum(desired_quantity * price_at_addition) AS goods FROM lines GROUP BY cart_id),
o AS (SELECT DISTINCT order_id, cart_id, buyer_id, order_date, coupon_id, order_status FROM customer_order),
s AS (SELECT order_id, count(*) AS n, max(shipping_cost) AS cost FROM shipping GROUP BY order_id)
SELECT o.order_id, g.goods::DECIMAL(38,2) AS goods, coalesce(s.n, 0)::BIGINT AS shipping_count,
  (CASE WHEN s.n IS NULL THEN 0 WHEN s.n = 1 THEN coalesce(s.cost, 0) END)::DECIMAL(10,2) AS shipping,
  (g.goods + CASE WHEN s.n IS NULL THEN 0 WHEN s.n = 1 THEN coalesce(s.cost, 0) END)::DECIMAL(38,2) AS order_total
FROM o LEFT JOIN goods g USING (cart_id) LEFT JOIN s USING (order_id)
