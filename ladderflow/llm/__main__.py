"""Entry point for running the corpus commands with ``python -m ladderflow.llm`` or ``spark-submit``."""

from ladderflow.cli import main
from ladderflow.llm import commands

if __name__ == "__main__":
    main(module=commands)
