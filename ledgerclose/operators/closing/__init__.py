"""Closing entries: prepared adjustments, accruals and deferrals."""
