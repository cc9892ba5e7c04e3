"""CLI entry point for `python -m castmart` and spark-submit."""

import sys

from castmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
