"""CLI entry point: ``python -m tablewarden.llm JOB ...``"""

from tablewarden.cli import main
from tablewarden.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
