"""Spark jobs that turn a feed of bicycle-theft reports into a star-schema warehouse."""

__version__ = "0.1.0"
