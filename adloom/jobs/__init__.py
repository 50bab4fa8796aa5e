"""Batch jobs. Each reads from a landing area and publishes its tables atomically."""
