WITH RECURSIVE l AS (SELECT DISTINCT b.bidder_id AS src, i.seller_id AS dst FROM bid b JOIN item i USING (item_id)),
e AS (SELECT src, dst FROM l UNION SELECT dst, src FROM l),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
sellers AS (SELECT DISTINCT dst AS node FROM l),
reach(node, comp) AS (SELECT node, node FROM nodes UNION SELECT e.dst, r.comp FROM reach r JOIN e ON e.src = r.node),
cc AS (SELECT node, min(comp) AS component_id FROM reach GROUP BY node)
SELECT cc.node AS user_id, cc.component_id, count(*) OVER (PARTITION BY cc.component_id)::BIGINT AS component_size,
  count(s.node) OVER (PARTITION BY cc.component_id)::BIGINT AS sellers
FROM cc LEFT JOIN sellers s ON s.node = cc.node
