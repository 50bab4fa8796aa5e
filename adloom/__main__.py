"""CLI entry point for `python -m adloom` and spark-submit."""

from adloom.cli import main

main()
