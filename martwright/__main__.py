"""CLI entry point for ``python -m martwright`` and ``spark-submit``."""

import sys

from martwright.cli import main

sys.exit(main())
