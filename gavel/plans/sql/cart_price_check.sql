WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
priced AS (
  SELECT l.cart_id, l.item_id, l.added_at, l.price_at_addition,
         greatest(CASE WHEN i.current_price = 0 THEN i.start_price ELSE i.current_price END,
                  (SELECT max(b.bid_amount) FROM bid b
                   WHERE b.item_id = l.item_id AND b.bid_amount > 0 AND b.bid_time <= l.added_at)) AS listing_price
  FROM lines l JOIN item i USING (item_id))
SELECT cart_id, item_id, added_at, price_at_addition, listing_price,
       (price_at_addition - listing_price)::DECIMAL(13,2) AS difference
FROM priced
