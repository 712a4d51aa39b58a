"""Command-line entry point for ``python -m topicloom`` and ``spark-submit``."""

import sys

from topicloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
