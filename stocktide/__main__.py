"""Entry point for ``python -m stocktide`` and ``spark-submit``."""

import sys

from stocktide.cli import main

sys.exit(main())
