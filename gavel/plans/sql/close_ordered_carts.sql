WITH cur AS (
  SELECT DISTINCT c.* FROM cart c
  JOIN (SELECT cart_id, max(updated_at) AS m FROM cart GROUP BY cart_id) l
    ON c.cart_id = l.cart_id AND c.updated_at = l.m
),
lo AS (SELECT cart_id, max(order_date) AS last_order FROM customer_order GROUP BY cart_id)
SELECT cur.cart_id, cur.user_id,
  CASE WHEN lo.last_order IS NOT NULL AND cur.status <> 'ordered' THEN 'ordered' ELSE cur.status END AS status,
  cur.created_at,
  CASE WHEN lo.last_order IS NOT NULL AND cur.status <> 'ordered' THEN lo.last_order ELSE cur.updated_at END AS updated_at,
  coalesce(lo.last_order IS NOT NULL AND cur.status <> 'ordered', false) AS changed
FROM cur LEFT JOIN lo USING (cart_id)
