"""Readers for the loaded tables, the billing directory, the workbook and stored query responses."""
