"""Batch jobs that load, rebuild and maintain stored tables."""
