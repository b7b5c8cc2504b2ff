"""Command-line entry point: `python -m linkloom --help`."""

import sys

from linkloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
