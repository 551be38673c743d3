"""CLI entry point for `python -m actigrade` and `spark-submit`."""

from actigrade.cli import main

main()
