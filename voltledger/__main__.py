"""CLI entry point for ``python -m voltledger`` and ``spark-submit``."""

import sys

from voltledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
