"""Run a corpus job on a folder of tables and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from chartfold.llm import jobs
from chartfold.session import get_or_create_session

JOBS = (
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.byte_bpe_round_trip,
    jobs.nearest_embeddings,
    jobs.balanced_shards,
    jobs.language_scores,
    jobs.stored_token_ids,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m chartfold.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--tables", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the outputs")
    arguments = parser.parse_args(argv)

    job = jobs_by_name[arguments.job]
    options = (
        {"output_dir": f"{arguments.output}/tokens"}
        if job is jobs.stored_token_ids
        else {}
    )
    job(get_or_create_session(), arguments.tables, **options).write.parquet(
        f"{arguments.output}/result"
    )


if __name__ == "__main__":
    main()
