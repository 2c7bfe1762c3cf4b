"""CLI entry point for ``python -m homelake`` and ``spark-submit``."""

import sys

from homelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
