"""Entry point for ``python -m lendflow``."""

import sys

from lendflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
