SELECT sender_id, receiver_id, count(DISTINCT message_id)::BIGINT AS msg_count
FROM message GROUP BY sender_id, receiver_id
