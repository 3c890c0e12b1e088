WITH cur AS (
  SELECT DISTINCT c.* FROM cart c
  JOIN (SELECT cart_id, max(updated_at) AS m FROM cart GROUP BY cart_id) l
    ON c.cart_id = l.cart_id AND c.updated_at = l.m
), lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
v AS (SELECT cart_id, count(*) AS lines, sum(desired_quantity * price_at_addition) AS value FROM lines GROUP BY cart_id)
SELECT cur.cart_id, cur.user_id, cur.status AS state, coalesce(v.lines, 0)::BIGINT AS lines,
  coalesce(v.value, 0)::DECIMAL(38,2) AS value,
  floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(cur.updated_at)) / 86400000000)::INTEGER AS idle_days
FROM cur LEFT JOIN v USING (cart_id)
WHERE cur.status IN ('active', 'cancelled')
  AND cur.cart_id NOT IN (SELECT cart_id FROM customer_order WHERE cart_id IS NOT NULL)
