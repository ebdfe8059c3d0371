"""Tests for the laneledger package."""
