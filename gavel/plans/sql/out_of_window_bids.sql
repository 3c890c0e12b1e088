SELECT b.bid_id, b.item_id, b.bid_time,
  CASE WHEN b.bid_time < i.start_time THEN 'early' ELSE 'late' END AS side,
  CASE WHEN b.bid_time < i.start_time THEN epoch_us(i.start_time) - epoch_us(b.bid_time)
       ELSE epoch_us(b.bid_time) - epoch_us(i.end_time) END::BIGINT AS outside_us
FROM (SELECT DISTINCT bid_id, item_id, bid_time FROM bid) b JOIN item i USING (item_id)
WHERE b.bid_time < i.start_time OR b.bid_time > i.end_time
