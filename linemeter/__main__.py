"""CLI entry point for ``python -m linemeter`` and ``spark-submit linemeter/__main__.py``."""

from linemeter.cli import main

main()
