"""CLI entry point. Run it with `python -m cytobin`, or pass this file to `spark-submit`."""

import sys

from cytobin.cli import main

sys.exit(main())
