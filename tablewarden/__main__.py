"""CLI entry point for ``python -m tablewarden`` and ``spark-submit``."""

from tablewarden.cli import main

if __name__ == "__main__":
    main()
