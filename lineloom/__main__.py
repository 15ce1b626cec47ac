"""Entry point for ``python -m lineloom`` and ``spark-submit``."""

from lineloom.cli import main

main()
