WITH i AS (SELECT DISTINCT item_id FROM item),
v AS (SELECT item_id, count(DISTINCT user_id) AS viewers FROM viewed_items WHERE item_id IS NOT NULL GROUP BY 1),
b AS (SELECT item_id, count(DISTINCT bidder_id) AS bidders FROM bid GROUP BY 1),
c AS (SELECT ci.item_id, count(DISTINCT ca.user_id) AS carters FROM cart_item ci JOIN cart ca USING (cart_id) GROUP BY 1),
o AS (SELECT ci.item_id, count(DISTINCT co.buyer_id) AS buyers FROM cart_item ci JOIN customer_order co USING (cart_id) GROUP BY 1)
SELECT i.item_id, coalesce(viewers, 0)::BIGINT AS viewers, coalesce(bidders, 0)::BIGINT AS bidders,
  coalesce(carters, 0)::BIGINT AS carters, coalesce(buyers, 0)::BIGINT AS buyers,
  CASE WHEN coalesce(viewers, 0) > 0 THEN coalesce(bidders, 0)::DOUBLE / viewers END AS view_to_bid
FROM i LEFT JOIN v USING (item_id) LEFT JOIN b USING (item_id) LEFT JOIN c USING (item_id) LEFT JOIN o USING (item_id)
