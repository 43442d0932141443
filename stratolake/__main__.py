"""Entry point for ``python -m stratolake`` and ``spark-submit``."""

from stratolake.cli import main

main()
