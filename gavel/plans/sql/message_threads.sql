WITH m AS (SELECT DISTINCT message_id, sender_id, receiver_id, sent_time FROM message WHERE sender_id <> receiver_id),
t AS (SELECT *, least(sender_id, receiver_id) AS user_a, greatest(sender_id, receiver_id) AS user_b FROM m),
p AS (SELECT *, lag(sender_id) OVER w AS prev_sender, lag(sent_time) OVER w AS prev_time FROM t
      WINDOW w AS (PARTITION BY user_a, user_b ORDER BY sent_time, message_id)),
r AS (SELECT user_a, user_b, (epoch_us(sent_time) - epoch_us(prev_time)) / 1000000.0 AS delay FROM p
      WHERE prev_sender IS NOT NULL AND prev_sender <> sender_id),
rr AS (SELECT *, row_number() OVER (PARTITION BY user_a, user_b ORDER BY delay) AS rn, count(*) OVER (PARTITION BY user_a, user_b) AS n FROM r),
med AS (SELECT user_a, user_b, max(n) AS replies, max(CASE WHEN rn = ceil(n / 2.0) THEN delay END) AS median_reply_s FROM rr GROUP BY 1, 2),
s AS (SELECT user_a, user_b, count(*) FILTER (WHERE sender_id = user_a) AS messages_ab,
        count(*) FILTER (WHERE sender_id = user_b) AS messages_ba, min(sent_time) AS first_time, max(sent_time) AS last_time
      FROM t GROUP BY 1, 2)
SELECT s.user_a, s.user_b, s.messages_ab::BIGINT AS messages_ab, s.messages_ba::BIGINT AS messages_ba, s.first_time, s.last_time,
  coalesce(med.replies, 0)::BIGINT AS replies, med.median_reply_s::DOUBLE AS median_reply_s
FROM s LEFT JOIN med USING (user_a, user_b)
