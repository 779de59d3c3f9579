"""Alerting jobs for fire, freezing and rising temperatures."""
