"""The command line of the text jobs: ``python -m tidewatch.llm JOB --data-dir ... --output ...``."""

from tidewatch.cli import dispatch_job
from tidewatch.llm import queries

JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.repeated_paragraphs,
    queries.benchmark_contamination,
    queries.document_pieces,
    queries.document_shards,
)


def main() -> None:
    dispatch_job({job.__name__: job for job in JOBS}, default=JOBS[0].__name__)


if __name__ == "__main__":
    main()
