WITH entries AS (
    SELECT DISTINCT wallet_id, wallet_tx_id, tx_time, CASE WHEN tx_type = 'payment' THEN -amount ELSE amount END AS change
    FROM wallet_transaction WHERE status = 'completed' AND tx_type IN ('deposit', 'refund', 'payment')
), running AS (
    SELECT *, sum(change) OVER (PARTITION BY wallet_id ORDER BY tx_time, wallet_tx_id ROWS UNBOUNDED PRECEDING) AS balance FROM entries
)
SELECT wallet_id,
    arg_min(wallet_tx_id, (tx_time, wallet_tx_id)) FILTER (balance < 0) AS first_tx_id,
    min(tx_time) FILTER (balance < 0) AS overdrawn_at,
    arg_min(balance, (tx_time, wallet_tx_id)) FILTER (balance < 0) AS balance_after,
    min(balance) AS lowest, sum(change) AS closing
FROM running GROUP BY wallet_id HAVING min(balance) < 0
