"""Billing rules as column expressions, using only Spark's built-in functions."""
