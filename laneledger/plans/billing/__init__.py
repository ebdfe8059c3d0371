"""Billing run jobs: volume tiers, pricing, regional exports and control totals."""
