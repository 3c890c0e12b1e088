WITH b AS (SELECT DISTINCT bid_id, item_id, bid_time, bid_amount FROM bid WHERE bid_amount > 0),
p AS (SELECT *, max(bid_amount) OVER (PARTITION BY item_id ORDER BY bid_time, bid_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_high FROM b)
SELECT bid_id, item_id, bid_time, bid_amount, prev_high,
  (bid_amount - prev_high)::DECIMAL(13,2) AS increment,
  (prev_high IS NULL OR bid_amount > prev_high) AS is_new_high FROM p
