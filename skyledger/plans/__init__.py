"""Warehouse jobs: staging, facts, history, marts and refresh runs."""
