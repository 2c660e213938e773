"""Entry point for ``python -m maltlake`` and ``spark-submit``."""

import sys

from maltlake.cli import main

sys.exit(main())
