"""Command-line interface: ``python -m grantlens.llm <job> <input_dir> [options]``."""

from grantlens.cli import main
from grantlens.jobs import discover_jobs
from grantlens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), description="Training data for language models.")
