"""Ingestion jobs that turn raw feeds into clean tables and exports."""
