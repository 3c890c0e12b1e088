WITH s AS (SELECT lower(trim(shipping_method)) AS method,
    (epoch_us(delivery_date) - epoch_us(shipping_date)) / 3600000000.0 AS hours
  FROM shipping WHERE shipping_status = 'delivered' AND shipping_date IS NOT NULL AND delivery_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY method ORDER BY hours) AS rn, count(*) OVER (PARTITION BY method) AS n FROM s)
SELECT method, count(*)::BIGINT AS shipments, avg(hours)::DOUBLE AS mean_hours,
  max(CASE WHEN rn = ceil(n / 2.0) THEN hours END)::DOUBLE AS median_hours,
  count(*) FILTER (WHERE hours < 0)::BIGINT AS negative
FROM r GROUP BY method
