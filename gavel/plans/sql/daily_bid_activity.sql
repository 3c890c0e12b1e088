SELECT strftime(bid_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
  count(DISTINCT bid_id)::BIGINT AS bids, count(DISTINCT bidder_id)::BIGINT AS bidders
FROM bid WHERE bid_time >= TIMESTAMPTZ '2025-12-24 00:00:00+00' GROUP BY day ORDER BY day DESC
