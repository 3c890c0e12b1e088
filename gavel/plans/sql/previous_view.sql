WITH v AS (SELECT DISTINCT viewed_item_id, user_id, item_id, save_date FROM viewed_items),
p AS (SELECT *, lag(save_date) OVER (PARTITION BY user_id ORDER BY save_date, viewed_item_id) AS prev_view FROM v)
SELECT viewed_item_id, user_id, item_id, save_date, prev_view FROM p ORDER BY user_id, save_date, viewed_item_id
