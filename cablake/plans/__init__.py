"""Business logic for trips, expressed as DataFrame transformations."""
