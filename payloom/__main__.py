"""CLI entry point for ``python -m payloom`` and ``spark-submit``."""

import sys

from payloom.cli import main

sys.exit(main())
