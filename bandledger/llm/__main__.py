"""CLI entry point for the corpus jobs: ``python -m bandledger.llm JOB --data-dir ...``."""

import sys

from bandledger.cli import main
from bandledger.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
