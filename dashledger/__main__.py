"""Entry point for ``python -m dashledger`` and ``spark-submit``."""

import sys

from dashledger.cli import main

sys.exit(main())
