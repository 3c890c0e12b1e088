SELECT code, usage_count, expiration_date FROM discount_code WHERE coupon_id = 1
