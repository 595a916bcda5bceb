"""Command-line entry point for the text queries: `python -m gapmart.llm --help`."""

import sys

from gapmart.catalog import discover_jobs
from gapmart.cli import main
from gapmart.llm import queries

sys.exit(main(jobs=discover_jobs(queries)))
