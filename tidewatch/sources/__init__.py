"""Readers with explicit schemas, validation rules and parsers for raw lines."""
