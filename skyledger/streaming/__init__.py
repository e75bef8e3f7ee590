"""Structured Streaming jobs that keep the warehouse tables current."""
