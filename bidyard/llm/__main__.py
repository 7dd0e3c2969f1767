"""The command line for the corpus jobs: `python -m bidyard.llm JOB --data-dir IN --output-dir OUT`."""

from bidyard.cli import main
from bidyard.llm import queries

raise SystemExit(main(modules=[queries]))
