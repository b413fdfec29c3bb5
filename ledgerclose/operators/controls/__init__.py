"""Completeness and accuracy controls, and reconciliations between the accounting tables."""
