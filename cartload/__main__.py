"""Command-line entry point for `python -m cartload`."""

import sys

from cartload.cli import main

if __name__ == "__main__":
    sys.exit(main())
