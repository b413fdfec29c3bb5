"""Journal operators: fiscal periods, and ledger, tax and cash figures derived from the lines."""
