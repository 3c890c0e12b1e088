SELECT c.category_name, count(i.item_id)::BIGINT AS total_items
FROM (SELECT DISTINCT category_id, category_name FROM category) c
LEFT JOIN item i ON i.category_id = c.category_id
GROUP BY c.category_name ORDER BY total_items DESC, c.category_name
