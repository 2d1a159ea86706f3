"""CLI entry point for ``python -m panelrisk`` and ``spark-submit``."""

import sys

from panelrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
