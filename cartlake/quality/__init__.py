"""Data quality reports: data lost in cleaning, duplicate and orphaned keys, and reconciliation of totals."""
