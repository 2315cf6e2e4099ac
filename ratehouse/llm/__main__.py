"""Entry point for the corpus CLI, run with ``python -m ratehouse.llm`` or ``spark-submit``."""

from ratehouse.llm.cli import main

if __name__ == "__main__":
    main()
