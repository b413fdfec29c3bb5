"""General ledger operators: trial balances, financial statements and balance carry-forward."""
