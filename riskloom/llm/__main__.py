"""CLI entry point for the corpus jobs."""

from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
