"""Entry point for ``python -m pitmetry`` and ``spark-submit``."""

import sys

from pitmetry.cli.main import main

sys.exit(main())
