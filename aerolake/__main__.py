"""CLI entry point for ``python -m aerolake`` and ``spark-submit``."""

from aerolake.cli import main

if __name__ == "__main__":
    main()
