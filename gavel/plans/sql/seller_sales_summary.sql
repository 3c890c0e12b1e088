WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
ol AS (SELECT * FROM lines WHERE cart_id IN (SELECT cart_id FROM customer_order WHERE order_status <> 'cancelled')),
per AS (SELECT item_id, sum(desired_quantity) AS u, sum(desired_quantity * price_at_addition) AS g FROM ol GROUP BY 1)
SELECT i.seller_id, count(*)::BIGINT AS listings, count(*) FILTER (WHERE i.status = 'sold')::BIGINT AS sold,
  coalesce(sum(per.u), 0)::BIGINT AS units, coalesce(sum(per.g), 0)::DECIMAL(38,2) AS gmv
FROM item i LEFT JOIN per USING (item_id) GROUP BY i.seller_id
