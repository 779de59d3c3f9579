"""Baseline, clustering and scoring models trained on historical data."""
