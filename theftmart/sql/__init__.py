"""Spark SQL functions for the warehouse's date key, calendar and high-water mark."""
