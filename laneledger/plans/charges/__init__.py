"""Invoices, revenue reports and what-if pricing analyses."""
