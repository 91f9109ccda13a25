"""Readers of the raw inputs, and the ingest jobs that validate and publish them."""

from loadbid.sources.tables import read_prices, read_readings, read_registry, read_history

__all__ = ["read_prices", "read_readings", "read_registry", "read_history"]
