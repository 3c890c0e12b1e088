WITH o AS (SELECT DISTINCT order_id, buyer_id, order_date FROM customer_order),
m AS (SELECT DISTINCT buyer_id, year(order_date AT TIME ZONE 'UTC') * 12 + month(order_date AT TIME ZONE 'UTC') - 1 AS mi FROM o),
f AS (SELECT buyer_id, min(mi) AS c FROM m GROUP BY 1),
s AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', f.c // 12, f.c % 12 + 1) AS cohort, (m.mi - f.c)::INTEGER AS month_offset,
  s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_buyers
FROM m JOIN f USING (buyer_id) JOIN s USING (c) GROUP BY f.c, m.mi, s.cohort_size
