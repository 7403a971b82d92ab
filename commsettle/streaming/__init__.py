"""Continuous versions of the netting: positions, dedup, hourly units and late alerts."""
