SELECT i.seller_id, count(*)::BIGINT AS self_bids, count(DISTINCT b.item_id)::BIGINT AS items,
  max(b.bid_amount) AS max_self_bid
FROM (SELECT DISTINCT bid_id, item_id, bidder_id, bid_amount FROM bid) b JOIN item i USING (item_id)
WHERE b.bidder_id = i.seller_id GROUP BY i.seller_id
