"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm JOB``."""

from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
