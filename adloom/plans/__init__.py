"""Business logic for each source and report, expressed as DataFrame transformations."""
