"""CLI entry point for `python -m tallybook` and `spark-submit tallybook/__main__.py`."""

import sys

from tallybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
