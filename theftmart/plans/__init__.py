"""Batch jobs that write to the warehouse: landing, star schema loads, backfills and repairs."""
