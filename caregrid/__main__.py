"""CLI entry point for ``python -m caregrid`` and ``spark-submit``."""

import sys

from caregrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
