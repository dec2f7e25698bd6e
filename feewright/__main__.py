"""Entry point for `python -m feewright` and for spark-submit."""

import sys

from feewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
