"""Entry point for `python -m minutegauge` and `spark-submit`."""

import sys

from minutegauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
