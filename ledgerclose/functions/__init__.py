"""Column expressions shared by the jobs: money, the fiscal calendar, text and selections."""
