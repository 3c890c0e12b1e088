WITH u AS (SELECT DISTINCT user_id FROM user_account),
v AS (SELECT user_id, max(save_date) AS last_view FROM viewed_items GROUP BY 1),
b AS (SELECT bidder_id AS user_id, max(bid_time) AS last_bid FROM bid GROUP BY 1),
m AS (SELECT sender_id AS user_id, max(sent_time) AS last_message FROM message GROUP BY 1),
o AS (SELECT buyer_id AS user_id, max(order_date) AS last_order FROM customer_order GROUP BY 1),
j AS (SELECT u.user_id, last_view, last_bid, last_message, last_order,
        greatest(last_view, last_bid, last_message, last_order) AS last_active
      FROM u LEFT JOIN v USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN o USING (user_id))
SELECT *, (last_active IS NULL OR last_active < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY) AS dormant FROM j
