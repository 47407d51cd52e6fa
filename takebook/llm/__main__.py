"""CLI entry point for the training data jobs: `python -m takebook.llm JOB DATA_DIR [--save NEW_FOLDER]`."""

from takebook.cli import main
from takebook.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_predictions,
    queries.near_duplicate_report,
    queries.repeated_bytes_report,
    queries.repeated_sentences_report,
    queries.contamination_report,
    queries.packing_plan,
    queries.neighbour_search,
    queries.shard_plan,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
