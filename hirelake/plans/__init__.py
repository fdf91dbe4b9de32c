"""Batch jobs that write tables: loads, refreshes, incremental merges and exports."""
