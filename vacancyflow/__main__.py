"""CLI entry point for `python -m vacancyflow` and `spark-submit`."""

from vacancyflow.cli import main

main()
