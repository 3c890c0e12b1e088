SELECT item_id, start_price,
  CASE WHEN current_price = 0 THEN start_price ELSE current_price END AS current_price, status
FROM item
