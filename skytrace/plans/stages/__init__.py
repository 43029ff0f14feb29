"""Intermediate results of the main jobs, with one query per pipeline stage.

Use these to trace where a message or point was dropped or modified before reaching a table or map.
"""
