"""Structured Streaming jobs and their output tables."""
