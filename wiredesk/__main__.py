"""Entry point for `python -m wiredesk` and `spark-submit`."""

import sys

from wiredesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
