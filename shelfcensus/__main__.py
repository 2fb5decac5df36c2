"""Entry point for ``python -m shelfcensus`` and ``spark-submit``."""

from shelfcensus.cli import main

if __name__ == "__main__":
    main()
