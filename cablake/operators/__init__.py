"""Reusable DataFrame operators for building the trip plans."""
