"""Fare, tip and demand models, with evaluation and monitoring."""
