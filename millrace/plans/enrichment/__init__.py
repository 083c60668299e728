"""Enrich items with brand names and tax rates from separate streams."""
