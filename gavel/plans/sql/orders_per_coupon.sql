SELECT d.code, count(DISTINCT o.order_id)::BIGINT AS orders_used
FROM customer_order o JOIN discount_code d ON o.coupon_id = d.coupon_id GROUP BY d.code
