"""Test suite for ledgerclose."""
