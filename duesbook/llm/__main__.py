"""Command-line entry point for the corpus jobs: ``python -m duesbook.llm``."""

from duesbook.catalog import discover_jobs
from duesbook.cli import main
from duesbook.llm import jobs

CORPUS_JOBS = {
    name: job
    for name, job in discover_jobs(jobs).items()
    if job is not jobs.read_corpus
}

if __name__ == "__main__":
    main(topics={"Training data": CORPUS_JOBS})
