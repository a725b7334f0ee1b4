"""CLI entry point for ``python -m storyhour`` and ``spark-submit``."""

import sys

from storyhour.cli import main

if __name__ == "__main__":
    sys.exit(main())
