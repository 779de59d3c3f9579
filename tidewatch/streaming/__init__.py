"""Run operators on Structured Streaming, with restart recovery and end-of-input handling."""
