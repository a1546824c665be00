"""Run the CLI with ``python -m wattledger``, or pass this file to ``spark-submit``."""

import sys

from wattledger.cli import main

sys.exit(main())
