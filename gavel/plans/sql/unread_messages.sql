SELECT u.username, count(DISTINCT m.message_id)::BIGINT AS unread
FROM message m JOIN (SELECT DISTINCT user_id, username FROM user_account) u ON m.receiver_id = u.user_id
WHERE m.message_status = 'sent' GROUP BY u.username
