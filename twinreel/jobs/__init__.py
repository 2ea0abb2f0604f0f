"""Restartable jobs that load, maintain and audit the stored tables."""
