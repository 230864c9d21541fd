"""Entry point for `python -m cabtally COMMAND ...` and `spark-submit`."""

import sys

from cabtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
