"""CLI entry point for ``python -m ladderflow`` and ``spark-submit``."""

from ladderflow.cli import main

if __name__ == "__main__":
    main()
