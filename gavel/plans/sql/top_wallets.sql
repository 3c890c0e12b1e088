WITH done AS (
    SELECT DISTINCT wallet_tx_id, wallet_id, CASE WHEN tx_type = 'payment' THEN -amount ELSE amount END AS change
    FROM wallet_transaction WHERE status = 'completed' AND tx_type IN ('deposit', 'refund', 'payment')
), balances AS (SELECT wallet_id, sum(change) AS balance FROM done GROUP BY wallet_id)
SELECT DISTINCT user_id, coalesce(balance, 0) AS balance FROM wallet_transaction LEFT JOIN balances USING (wallet_id)
ORDER BY balance DESC, user_id LIMIT 5
