"""Data quality audits for the source feed, lookup tables, load schedule and warehouse."""
