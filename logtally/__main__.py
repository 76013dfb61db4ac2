"""``python -m logtally REPORT DATA_DIR [--output PATH]``: run one report."""

import sys

from logtally.cli import main

sys.exit(main())
