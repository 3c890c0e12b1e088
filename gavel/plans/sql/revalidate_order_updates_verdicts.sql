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
acc AS (SELECT coupon_id, count(*) AS n FROM verdicts WHERE verdict = 'accepted' GROUP BY coupon_id),
codes AS (SELECT d.coupon_id, d.expiration_date, d.min_order_amount, d.usage_limit,
            d.usage_count + coalesce(acc.n, 0) AS used FROM discount_code d LEFT JOIN acc USING (coupon_id)),
sh AS (SELECT order_id, count(*) AS n, max(shipping_cost) AS cost FROM shipping GROUP BY order_id),
upd AS (SELECT u.update_id, o.order_id, o.coupon_id, u.update_time,
          g.goods + CASE WHEN sh.n IS NULL THEN 0 WHEN sh.n = 1 THEN coalesce(sh.cost, 0) END AS total,
          coalesce(sh.n, 0) >= 2 AS ambiguous
        FROM (SELECT DISTINCT update_id, order_id, update_time FROM order_updates) u JOIN o USING (order_id)
        LEFT JOIN goods g USING (cart_id) LEFT JOIN sh USING (order_id) WHERE o.coupon_id IS NOT NULL),
uj AS (SELECT upd.*, c.coupon_id AS known, c.expiration_date, c.min_order_amount, c.usage_limit, c.used
       FROM upd LEFT JOIN codes c USING (coupon_id)),
up AS (SELECT *, CASE WHEN ambiguous THEN 'ambiguous_shipping'
                      WHEN total > 9999999999.99 THEN 'total_overflow'
                      WHEN known IS NULL THEN 'unknown_coupon'
                      WHEN update_time > expiration_date THEN 'expired'
                      WHEN total < min_order_amount THEN 'below_minimum' END AS pre FROM uj),
ur AS (SELECT *, row_number() OVER (PARTITION BY coupon_id ORDER BY update_time, update_id) AS n FROM up WHERE pre IS NULL)
SELECT update_id, order_id, coupon_id, total::DECIMAL(38,2) AS order_total, pre AS verdict FROM up WHERE pre IS NOT NULL
UNION ALL
SELECT update_id, order_id, coupon_id, total::DECIMAL(38,2),
  CASE WHEN used::BIGINT + n <= usage_limit THEN 'accepted' ELSE 'limit_reached' END FROM ur
