"""Run a corpus command with `python -m stridebeat.llm`, or pass this file to `spark-submit`."""

import sys

from stridebeat.llm.cli import main

sys.exit(main())
