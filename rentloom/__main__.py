"""Entry point for ``python -m rentloom`` and ``spark-submit``."""

import sys

from rentloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
