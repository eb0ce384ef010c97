"""Run the corpus queries from the command line: ``python -m loadcast.llm JOB FOLDER [options]``."""

from loadcast.cli import main
from loadcast.jobs import discover_jobs
from loadcast.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
