SELECT seq, account_id AS id FROM account_transactions WHERE account_id IS NOT NULL
