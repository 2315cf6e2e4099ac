"""CLI entry point for ``python -m ratehouse`` and ``spark-submit``."""

from ratehouse.cli import main

if __name__ == "__main__":
    main()
