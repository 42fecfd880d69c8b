"""CLI entry point for ``python -m salesmart``."""

import sys

from salesmart.cli import main

sys.exit(main())
