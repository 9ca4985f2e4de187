"""Structured Streaming jobs over the sale-event topic."""
