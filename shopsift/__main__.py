"""Entry point for ``python -m shopsift`` and ``spark-submit``."""

import sys

from shopsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
