"""Structured Streaming jobs that keep the audit, the trend and the fact table current."""
