WITH items_after_bids AS (
  SELECT i.item_id, i.seller_id, i.category_id, i.title, i.start_price, i.reserve_price,
         i.start_time, i.end_time,
         CASE WHEN s.top IS NULL THEN i.p0 ELSE greatest(i.p0, s.top) END AS current_price,
         CASE WHEN s.top IS NOT NULL AND i.status = 'draft' THEN 'active' ELSE i.status END AS status,
         coalesce(s.n, 0) AS bid_count
  FROM (SELECT *, CASE WHEN current_price = 0 THEN start_price ELSE current_price END AS p0 FROM item) i
  LEFT JOIN (SELECT item_id, max(bid_amount) AS top, count(DISTINCT bid_id) AS n
             FROM bid WHERE bid_amount > 0 GROUP BY item_id) s USING (item_id)
), roots AS (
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
c AS (SELECT r.root_category_id, i.status, i.start_price, i.current_price
      FROM items_after_bids i LEFT JOIN roots r ON r.category_id = i.category_id WHERE i.status IN ('sold', 'ended')),
q AS (SELECT root_category_id, current_price::DOUBLE / start_price::DOUBLE AS ratio FROM c WHERE status = 'sold' AND start_price > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY root_category_id ORDER BY ratio) AS rn,
             count(*) OVER (PARTITION BY root_category_id) AS n FROM q),
med AS (SELECT root_category_id, max(CASE WHEN rn = ceil(0.5 * n) THEN ratio END) AS m FROM k GROUP BY 1),
cnt AS (SELECT root_category_id, count(*) AS closed, count(*) FILTER (WHERE status = 'sold') AS sold FROM c GROUP BY 1)
SELECT cnt.root_category_id, cnt.closed::BIGINT AS closed, cnt.sold::BIGINT AS sold,
  cnt.sold::DOUBLE / cnt.closed AS sell_through, med.m::DOUBLE AS median_price_ratio
FROM cnt LEFT JOIN med ON cnt.root_category_id IS NOT DISTINCT FROM med.root_category_id
