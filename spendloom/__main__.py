"""CLI entry point. Run ``python -m spendloom`` or pass this file to spark-submit."""

import sys

from spendloom.cli import main

sys.exit(main())
