"""CLI entry point. Run ``python -m twinsift`` or pass this file to ``spark-submit``."""

import sys

from twinsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
