"""Command-line entry point: ``python -m tallydesk --help``."""

import sys

from tallydesk.cli import main

sys.exit(main())
