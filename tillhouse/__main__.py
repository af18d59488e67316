"""Run a job with ``python -m tillhouse``, or pass this file to ``spark-submit``."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
