WITH RECURSIVE e AS (
  SELECT sender_id AS src, receiver_id AS dst FROM message UNION SELECT receiver_id, sender_id FROM message),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
reach(node, comp) AS (SELECT node, node FROM nodes UNION SELECT e.dst, r.comp FROM reach r JOIN e ON e.src = r.node),
cc AS (SELECT node, min(comp) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS component_size FROM cc
