"""Entry point for ``python -m ladderlake`` and ``spark-submit``."""

import sys

from ladderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
