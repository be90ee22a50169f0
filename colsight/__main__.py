"""Entry point for `python -m colsight` and for spark-submit."""

import sys

from colsight.cli import main

sys.exit(main())
