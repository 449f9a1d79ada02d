"""Entry point for `python -m cityflow` and spark-submit."""

from cityflow.cli import main

main()
