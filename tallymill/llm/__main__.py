"""Command-line entry point for the corpus operators: ``python -m tallymill.llm <job> ...``."""

from tallymill.cli import main
from tallymill.llm.jobs import JOBS

main(jobs=JOBS)
