"""Connectors for external data: CSV files, message topics, databases and recorded datasets."""
