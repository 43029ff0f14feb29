"""Estimation and prediction models trained on stored traffic data."""
