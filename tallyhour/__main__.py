"""Entry point for `python -m tallyhour` and `spark-submit`."""

import sys

from tallyhour.cli import main

if __name__ == "__main__":
    sys.exit(main())
