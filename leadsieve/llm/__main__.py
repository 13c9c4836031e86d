"""Run one of the text jobs over a folder of tables and store its result as Parquet."""

import argparse

from leadsieve.llm.jobs import JOBS
from leadsieve.session import build_session, tune_shuffle_partitions
from leadsieve.sources.location import Location

# Text expands when decoded, so these jobs need smaller partitions than tabular jobs.
_EXPANSION_FACTOR = 4


def main(argv: list[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser("python -m leadsieve.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of corpus tables")
    parser.add_argument(
        "--save", required=True, help="new folder to store the result in"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(
        spark, _EXPANSION_FACTOR * Location(spark, args.data).size()
    )
    JOBS[args.job](spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
