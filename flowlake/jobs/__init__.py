"""Restartable jobs that load and rebuild a warehouse."""
