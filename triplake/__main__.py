"""``python -m triplake``: the command-line entry point."""

import sys

from triplake.cli import main

sys.exit(main())
