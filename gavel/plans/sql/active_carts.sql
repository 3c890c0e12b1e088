WITH cur AS (
  SELECT DISTINCT c.* FROM cart c
  JOIN (SELECT cart_id, max(updated_at) AS m FROM cart GROUP BY cart_id) l
    ON c.cart_id = l.cart_id AND c.updated_at = l.m
)
SELECT cart_id, user_id, created_at FROM cur WHERE status = 'active'
