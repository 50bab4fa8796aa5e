"""Output sinks: warehouse tables, CSV files and scratch tables."""
