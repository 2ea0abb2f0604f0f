"""Batch and streaming analytics on Spark for viewers' watch and rating events."""

__version__ = "0.1.0"
