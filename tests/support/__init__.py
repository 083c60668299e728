"""Synthetic test data and independent reference implementations for expected results."""
