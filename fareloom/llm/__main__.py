"""Command-line interface to apply one operator to a corpus directory and write the result as Parquet."""

import argparse

from fareloom.llm import queries
from fareloom.session import build_session

JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.personal_data,
    queries.source_mix,
    queries.packed_documents,
    queries.nearest_embeddings,
)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m fareloom.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(args.job), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
