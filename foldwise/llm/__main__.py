"""CLI entry point for the corpus jobs: `python -m foldwise.llm JOB --input FOLDER --output FOLDER`."""

from foldwise.cli import discover_analyses, main
from foldwise.llm import jobs

JOBS = {
    name: job
    for name, job in discover_analyses([jobs]).items()
    if job is not jobs.read_table
}

if __name__ == "__main__":
    main(available=JOBS)
