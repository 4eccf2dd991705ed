"""Structured Streaming jobs over the ledger logs."""
