"""Command-line entry point for the corpus jobs: ``python -m staywatch.llm JOB DATA_DIR``."""

from staywatch.cli import discover_jobs, main
from staywatch.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
