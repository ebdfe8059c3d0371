"""Distributions and compact summaries of the parcels."""
