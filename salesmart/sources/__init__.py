"""Readers for source tables, landed lines and raw input files."""
