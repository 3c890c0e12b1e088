SELECT count(DISTINCT user_id)::BIGINT AS total_users FROM user_account
