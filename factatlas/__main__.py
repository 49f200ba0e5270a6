"""CLI entry point. Run ``python -m factatlas`` or pass this file to ``spark-submit``."""

import sys

from factatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
