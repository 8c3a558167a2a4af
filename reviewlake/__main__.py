"""``python -m reviewlake``: see ``reviewlake.cli``."""

import sys

from reviewlake.cli import main

sys.exit(main())
