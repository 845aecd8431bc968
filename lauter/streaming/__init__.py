"""Structured Streaming jobs that keep the tables of a lake up to date."""
