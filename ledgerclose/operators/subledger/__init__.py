"""Customer and supplier subledger operators: open items, balances, payments and master data."""
