"""CLI entry point. Run `python -m stridebeat`, or pass this file to `spark-submit`."""

import sys

from stridebeat.cli import main

sys.exit(main())
