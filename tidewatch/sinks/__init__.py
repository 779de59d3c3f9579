"""Idempotent sinks that are safe under write retries and job reruns."""
