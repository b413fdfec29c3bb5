"""Spark jobs for the month-end and year-end close of a general ledger."""

__version__ = "0.1.0"
