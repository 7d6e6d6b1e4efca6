"""Theft analytics by manufacturer, location and time."""
