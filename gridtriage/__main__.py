"""Entry point for `python -m gridtriage` and for spark-submit."""

import sys

from gridtriage.cli import main

if __name__ == "__main__":
    sys.exit(main())
