WITH roots AS (
  WITH RECURSIVE c AS (SELECT DISTINCT category_id, parent_category_id FROM category),
  walk(category_id, next_id, ids, done) AS (
    SELECT category_id, parent_category_id, [category_id], parent_category_id IS NULL FROM c
    UNION ALL
    SELECT w.category_id, p.parent_category_id,
      CASE WHEN p.category_id IS NOT NULL AND NOT list_contains(w.ids, p.category_id) THEN list_append(w.ids, p.category_id) ELSE w.ids END,
      p.category_id IS NULL OR list_contains(w.ids, p.category_id) OR p.parent_category_id IS NULL
    FROM walk w LEFT JOIN c p ON p.category_id = w.next_id WHERE NOT w.done
  )
  SELECT category_id,
    CASE WHEN next_id IS NOT NULL AND list_contains(ids, next_id) THEN NULL ELSE ids[len(ids)] END AS root_category_id
  FROM walk WHERE done
), lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
o AS (SELECT DISTINCT order_id, cart_id, order_date FROM customer_order WHERE order_status <> 'cancelled'),
li AS (SELECT l.*, r.root_category_id FROM lines l JOIN item i USING (item_id) LEFT JOIN roots r ON r.category_id = i.category_id)
SELECT li.root_category_id, strftime(o.order_date AT TIME ZONE 'UTC', '%Y-%m') AS ym,
  count(DISTINCT o.order_id)::BIGINT AS orders, sum(li.desired_quantity * li.price_at_addition)::DECIMAL(38,2) AS gmv
FROM o JOIN li USING (cart_id) GROUP BY 1, 2
