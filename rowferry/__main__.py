"""Entry point for ``python -m rowferry`` and ``spark-submit``."""

import sys

from rowferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
