WITH lines AS (SELECT DISTINCT cart_id, item_id, added_at, desired_quantity, price_at_addition FROM cart_item),
goods AS (SELECT cart_id, sum(desired_quantity * price_at_addition) AS goods FROM lines GROUP BY cart_id),
o AS (SELECT DISTINCT order_id, cart_id, buyer_id, order_date, coupon_id, order_status FROM customer_order),
a AS (SELECT o.*, g.goods FROM o LEFT JOIN goods g USING (cart_id)),
j AS (SELECT a.*, d.coupon_id AS known, d.expiration_date, d.min_order_amount, d.usage_count, d.usage_limit
      FROM a LEFT JOIN discount_code d USING (coupon_id)),
p AS (SELECT *, CASE WHEN coupon_id IS NULL THEN 'no_coupon'
                     WHEN goods > 9999999999.99 THEN 'total_overflow'
                     WHEN known IS NULL THEN 'unknown_coupon'
                     WHEN order_date > expiration_date THEN 'expired'
                     WHEN goods < min_order_amount THEN 'below_minimum' END AS pre FROM j),
r AS (SELECT *, row_number() OVER (PARTITION BY coupon_id ORDER BY order_date, order_id) AS n FROM p WHERE pre IS NULL),
verdicts AS (
  SELECT order_id, coupon_id, goods, pre AS verdict FROM p WHERE pre IS NOT NULL
  UNION ALL
  SELECT order_id, coupon_id, goods,
         CASE WHEN usage_count::BIGINT + n <= usage_limit THEN 'accepted' ELSE 'limit_reached' END FROM r),
ol AS (SELECT o.order_id, o.coupon_id, l.item_id, l.desired_quantity * l.price_at_addition AS v
       FROM o LEFT JOIN lines l USING (cart_id)),
per AS (SELECT ol.order_id, d.item_id AS coupon_item, d.discount_type, d.discount_value,
               coalesce(sum(ol.v), 0) AS subtotal,
               coalesce(sum(CASE WHEN ol.item_id = d.item_id THEN ol.v END), 0) AS item_base
        FROM ol LEFT JOIN discount_code d ON d.coupon_id = ol.coupon_id
        GROUP BY ol.order_id, d.item_id, d.discount_type, d.discount_value),
disc AS (SELECT per.*, CASE WHEN coupon_item IS NULL THEN subtotal ELSE item_base END AS base,
                (v.verdict = 'accepted') AS acc
         FROM per LEFT JOIN verdicts v USING (order_id)),
ship AS (SELECT order_id, sum(coalesce(shipping_cost, 0)) AS shipping FROM shipping GROUP BY order_id),
payable AS (
  SELECT d.order_id, d.subtotal::DECIMAL(38,2) AS subtotal,
    (CASE WHEN d.acc THEN least(CASE WHEN d.discount_type = 'percentage' THEN round(d.base * d.discount_value * 0.01, 2)
                                    WHEN d.discount_type = 'fixed' THEN d.discount_value ELSE 0 END, d.base)
          ELSE 0 END)::DECIMAL(38,2) AS discount,
    coalesce(s.shipping, 0)::DECIMAL(38,2) AS shipping
  FROM disc d LEFT JOIN ship s USING (order_id)),
v AS (SELECT v.coupon_id, v.verdict, p.subtotal, p.discount FROM verdicts v JOIN payable p USING (order_id)
      WHERE v.coupon_id IS NOT NULL),
per_coupon AS (SELECT coupon_id, count(*) AS attempts,
          count(*) FILTER (WHERE verdict = 'accepted') AS accepted,
          count(*) FILTER (WHERE verdict = 'expired') AS expired,
          count(*) FILTER (WHERE verdict = 'below_minimum') AS below_minimum,
          count(*) FILTER (WHERE verdict = 'limit_reached') AS limit_reached,
          sum(CASE WHEN verdict = 'accepted' THEN subtotal ELSE 0 END) AS accepted_subtotal,
          sum(CASE WHEN verdict = 'accepted' THEN discount ELSE 0 END) AS discount_granted
        FROM v GROUP BY coupon_id)
SELECT d.coupon_id, d.code, coalesce(attempts, 0)::BIGINT AS attempts, coalesce(accepted, 0)::BIGINT AS accepted,
  coalesce(expired, 0)::BIGINT AS expired, coalesce(below_minimum, 0)::BIGINT AS below_minimum,
  coalesce(limit_reached, 0)::BIGINT AS limit_reached,
  coalesce(accepted_subtotal, 0)::DECIMAL(38,2) AS accepted_subtotal,
  coalesce(discount_granted, 0)::DECIMAL(38,2) AS discount_granted
FROM discount_code d LEFT JOIN per_coupon USING (coupon_id)
