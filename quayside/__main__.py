"""Entry point: run ``python -m quayside job.toml``, or pass this file to ``spark-submit``."""

import sys

from quayside.cli import main

if __name__ == "__main__":
    sys.exit(main())
