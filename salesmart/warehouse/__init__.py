"""Extracts, data quality checks and views for the sales, staff and production warehouse."""
