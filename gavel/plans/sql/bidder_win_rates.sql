WITH closed AS (SELECT * FROM item WHERE end_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
v AS (SELECT DISTINCT b.bid_id, b.item_id, b.bidder_id, b.bid_amount, b.bid_time
      FROM bid b JOIN closed c USING (item_id)
      WHERE b.bid_amount > 0 AND b.bid_time >= c.start_time AND b.bid_time <= c.end_time),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY bid_amount DESC, bid_time, bid_id) AS rn,
             count(*) OVER (PARTITION BY item_id) AS n FROM v),
outc AS (SELECT c.item_id, r.bidder_id AS winner_id, r.bid_amount AS winning_amount
         FROM closed c LEFT JOIN (SELECT * FROM r WHERE rn = 1) r USING (item_id)),
entered AS (SELECT bidder_id, count(DISTINCT item_id) AS auctions FROM v GROUP BY bidder_id),
won AS (SELECT winner_id AS bidder_id, count(*) AS won, sum(winning_amount) AS amt FROM outc WHERE winner_id IS NOT NULL GROUP BY 1)
SELECT e.bidder_id, e.auctions::BIGINT AS auctions, coalesce(w.won, 0)::BIGINT AS won,
  coalesce(w.won, 0)::DOUBLE / e.auctions AS win_rate, coalesce(w.amt, 0)::DECIMAL(38,2) AS won_amount
FROM entered e LEFT JOIN won w USING (bidder_id)
