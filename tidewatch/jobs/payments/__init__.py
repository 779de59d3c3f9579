"""Alerts and reports on account transactions."""
