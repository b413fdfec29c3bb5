"""Foreign currency: exchange rate lookup, item revaluation and balance translation."""
