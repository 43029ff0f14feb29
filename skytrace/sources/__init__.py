"""Readers for feeds, files and datasets, and the tables that jobs write."""
