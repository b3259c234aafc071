"""Structured Streaming jobs that keep reports and checks current as order lines arrive."""
