WITH c AS (SELECT DISTINCT wallet_tx_id, wallet_id, tx_type, amount FROM wallet_transaction WHERE status = 'completed')
SELECT wallet_id, count(*)::BIGINT AS transactions,
  sum(CASE WHEN tx_type = 'deposit' THEN amount ELSE 0 END)::DECIMAL(38,2) AS deposits,
  sum(CASE WHEN tx_type = 'refund' THEN amount ELSE 0 END)::DECIMAL(38,2) AS refunds,
  sum(CASE WHEN tx_type = 'payment' THEN amount ELSE 0 END)::DECIMAL(38,2) AS payments,
  sum(CASE WHEN tx_type IN ('deposit', 'refund') THEN amount WHEN tx_type = 'payment' THEN -amount ELSE 0 END)::DECIMAL(38,2) AS net_flow
FROM c GROUP BY wallet_id
