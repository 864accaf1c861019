"""CLI entry point for ``python -m paytide`` and ``spark-submit``."""

from paytide.cli import main

main()
