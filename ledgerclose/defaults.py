"""Default close parameters, used by jobs unless the caller overrides them."""

from datetime import date, datetime

CLOSING_YEAR = 2025
YEAR_START = date(CLOSING_YEAR, 4, 1)
YEAR_END = date(CLOSING_YEAR + 1, 3, 31)

# First fiscal year covered by the journal; earlier activity is in the ledger's opening balances.
FIRST_JOURNAL_YEAR = 2023

# Snapshot cutoff: the stored ledger excludes postings entered at or after this timestamp.
LEDGER_COPIED_AT = datetime(2026, 4, 3)

GROUP_CURRENCY = "INR"
LANGUAGE = "E"

RETAINED_EARNINGS_ACCOUNT = "339010"
DEFERRAL_ACCOUNT = "158010"
DEFERRAL_DIFFERENCES_ACCOUNT = "613010"
DEPRECIATION_EXPENSE_ACCOUNT = "691010"
DEPRECIATION_RESERVE_ACCOUNT = "029010"
RECEIVABLES_REVALUATION_ACCOUNT = "158020"
PAYABLES_REVALUATION_ACCOUNT = "237020"
EXCHANGE_DIFFERENCES_ACCOUNT = "614010"
PURCHASES_ACCOUNT = "661010"
RECEIPT_CLEARING_ACCOUNT = "237010"
