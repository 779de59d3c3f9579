"""Sensor fleet monitoring: status, traffic volume and data quality."""
