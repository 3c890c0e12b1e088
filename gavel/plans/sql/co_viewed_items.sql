WITH v AS (SELECT DISTINCT user_id, item_id FROM viewed_items WHERE item_id IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS users
FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 3
