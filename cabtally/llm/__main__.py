"""Entry point for `python -m cabtally.llm COMMAND ...` and `spark-submit`."""

import sys

from cabtally.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
