"""CLI entry point for ``python -m hoopmill`` and ``spark-submit``."""

import sys

from hoopmill.cli import main

sys.exit(main())
