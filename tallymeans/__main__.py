"""Entry point for ``python -m tallymeans``."""

import sys

from tallymeans.cli import main

if __name__ == "__main__":
    sys.exit(main())
