"""Run one of the training-data jobs on a data folder and save its result as Parquet."""

import argparse

from tallyworks.llm import jobs
from tallyworks.session import build_session

JOBS = (
    jobs.quality_rules,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.text_near_duplicates,
    jobs.embedding_near_duplicates,
    jobs.source_mix,
    jobs.token_round_trip,
    jobs.document_shards,
)


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m tallyworks.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data", help="the folder with the job's tables")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
