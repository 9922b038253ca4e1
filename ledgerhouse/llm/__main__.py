"""Run one corpus job from the command line."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter

from ledgerhouse.registry import get_package_jobs
from ledgerhouse.session import build_session

if __name__ == "__main__":
    jobs = get_package_jobs("llm")
    listing = "\n".join(f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items())
    parser = ArgumentParser(
        description=__doc__, epilog=listing, formatter_class=RawDescriptionHelpFormatter
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--out", required=True, help="new folder for the result as Parquet"
    )
    arguments = parser.parse_args()
    jobs[arguments.job](build_session(), arguments.data).write.parquet(arguments.out)
