"""Entry point for ``python -m bandledger`` and ``spark-submit``."""

import sys

from bandledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
