"""Purchasing operators for goods receipts and supplier invoices."""
