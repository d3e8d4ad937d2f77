"""CLI for the corpus jobs: ``python -m daycast.llm JOB INPUT_DIR [OUTPUT_DIR] [options]``."""

from daycast.cli import main
from daycast.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_sketches,
        jobs.near_duplicate_components,
        jobs.packed_pieces,
        jobs.archived_pages,
        jobs.personal_data_report,
        jobs.secret_report,
        jobs.nearest_embeddings,
        jobs.token_counts,
        jobs.predicted_languages,
        jobs.source_mix,
    )
}

if __name__ == "__main__":
    main(offered=JOBS)
