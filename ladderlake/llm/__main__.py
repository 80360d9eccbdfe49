"""Entry point for ``python -m ladderlake.llm`` and ``spark-submit``."""

from ladderlake.llm.cli import main

if __name__ == "__main__":
    main()
