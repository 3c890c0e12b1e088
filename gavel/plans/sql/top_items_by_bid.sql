SELECT i.item_id, i.title, b.highest_bid
FROM (SELECT item_id, max(bid_amount) AS highest_bid FROM bid GROUP BY item_id) b
JOIN item i USING (item_id) ORDER BY b.highest_bid DESC, i.item_id LIMIT 5
