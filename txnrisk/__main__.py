"""CLI entry point, run with `python -m txnrisk` or as the application file for `spark-submit`."""

import sys

from txnrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
