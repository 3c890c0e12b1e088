SELECT receiver_id, sender_id, message_content, sent_time FROM (
  SELECT *, row_number() OVER (PARTITION BY receiver_id ORDER BY sent_time DESC, message_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM message)) WHERE rn = 1
