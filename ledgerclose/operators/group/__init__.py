"""Group accounting: intercompany balances and consolidation."""
