"""Entry point for ``python -m twinreel`` and ``spark-submit``."""

import sys

from twinreel.cli import main

sys.exit(main())
