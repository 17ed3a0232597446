"""CLI entry point for the corpus jobs: ``python -m stocktide.llm JOB DATA_DIR [options]``."""

import sys

from stocktide.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
