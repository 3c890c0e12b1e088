SELECT item_id, count(DISTINCT viewed_item_id)::BIGINT AS views FROM viewed_items
GROUP BY item_id ORDER BY views DESC, item_id ASC NULLS LAST LIMIT 5
