SELECT code, usage_count, usage_limit FROM discount_code ORDER BY usage_count DESC, code
