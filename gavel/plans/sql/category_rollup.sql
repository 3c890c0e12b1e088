WITH RECURSIVE c AS (SELECT DISTINCT category_id, category_name, parent_category_id FROM category),
walk(category_id, cur, next_id, ids, names, dangling, in_cycle, done) AS (
  SELECT category_id, category_id, parent_category_id, [category_id], [category_name], false, false,
         parent_category_id IS NULL FROM c
  UNION ALL
  SELECT w.category_id, coalesce(p.category_id, w.cur), p.parent_category_id,
    CASE WHEN p.category_id IS NOT NULL AND NOT list_contains(w.ids, p.category_id) THEN list_append(w.ids, p.category_id) ELSE w.ids END,
    CASE WHEN p.category_id IS NOT NULL AND NOT list_contains(w.ids, p.category_id) THEN list_append(w.names, p.category_name) ELSE w.names END,
    p.category_id IS NULL,
    p.category_id IS NOT NULL AND list_contains(w.ids, p.category_id),
    p.category_id IS NULL OR list_contains(w.ids, p.category_id) OR p.parent_category_id IS NULL
  FROM walk w LEFT JOIN c p ON p.category_id = w.next_id
  WHERE NOT w.done
),
fin AS (SELECT * FROM walk WHERE done),
direct AS (SELECT category_id, count(*) AS n FROM item WHERE category_id IS NOT NULL GROUP BY category_id),
anc AS (SELECT f.category_id AS src, unnest(f.ids) AS anc FROM fin f),
sub AS (SELECT anc, sum(d.n) AS n FROM anc JOIN direct d ON d.category_id = anc.src GROUP BY anc)
SELECT f.category_id,
  CASE WHEN f.in_cycle THEN NULL ELSE array_to_string(list_reverse(f.names), ' > ') END AS path,
  CASE WHEN f.in_cycle THEN NULL ELSE len(f.ids) - 1 END::INTEGER AS depth,
  f.dangling, f.in_cycle,
  coalesce(d.n, 0)::BIGINT AS direct_items, coalesce(s.n, 0)::BIGINT AS subtree_items
FROM fin f LEFT JOIN direct d USING (category_id) LEFT JOIN sub s ON s.anc = f.category_id
