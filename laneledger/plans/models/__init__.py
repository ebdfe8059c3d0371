"""Estimation and prediction models fitted on parcel and rate data."""
