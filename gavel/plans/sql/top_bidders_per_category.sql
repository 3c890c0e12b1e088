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
),
b AS (SELECT DISTINCT bid_id, item_id, bidder_id FROM bid),
j AS (SELECT r.root_category_id, b.bidder_id, b.item_id FROM b JOIN item i USING (item_id)
      JOIN roots r ON r.category_id = i.category_id WHERE r.root_category_id IS NOT NULL),
per AS (SELECT root_category_id, bidder_id, count(*) AS bids, count(DISTINCT item_id) AS items FROM j GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY root_category_id ORDER BY bids DESC, bidder_id) AS rank FROM per)
SELECT root_category_id, rank::INTEGER AS rank, bidder_id, bids::BIGINT AS bids, items::BIGINT AS items FROM rk WHERE rank <= 3
