"""CLI entry point for ``python -m nadirkit`` and ``spark-submit``."""

import sys

from nadirkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
