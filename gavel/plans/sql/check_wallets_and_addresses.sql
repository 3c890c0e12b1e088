SELECT 'shipping' AS table_name, 'fk:shipping_address_id' AS rule, shipping_id::VARCHAR AS row_key FROM shipping
WHERE shipping_address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION
SELECT 'address', 'fk:user_id', address_id::VARCHAR FROM address WHERE user_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'wallet_transaction', 'fk:user_id', wallet_tx_id::VARCHAR FROM wallet_transaction
WHERE user_id NOT IN (SELECT user_id FROM user_account WHERE user_id IS NOT NULL)
UNION
SELECT 'wallet_transaction', 'fk:payment_id', wallet_tx_id::VARCHAR FROM wallet_transaction
WHERE payment_id NOT IN (SELECT payment_id FROM payment_transaction WHERE payment_id IS NOT NULL)
UNION
SELECT 'wallet_transaction', 'enum:tx_type', wallet_tx_id::VARCHAR FROM wallet_transaction WHERE tx_type NOT IN ('deposit', 'payment', 'refund')
UNION
SELECT 'wallet_transaction', 'enum:status', wallet_tx_id::VARCHAR FROM wallet_transaction WHERE status NOT IN ('pending', 'completed', 'failed')
UNION
SELECT 'wallet_transaction', 'amount_positive', wallet_tx_id::VARCHAR FROM wallet_transaction WHERE NOT amount > 0
UNION
SELECT 'wallet', 'unique:user_id', a.wallet_id::VARCHAR FROM wallet_transaction a JOIN wallet_transaction b ON a.user_id = b.user_id AND a.wallet_id <> b.wallet_id
