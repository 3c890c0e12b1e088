SELECT DISTINCT bid_id, bidder_id, bid_amount, bid_time FROM bid WHERE item_id = 1
ORDER BY bid_time DESC, bid_id DESC
