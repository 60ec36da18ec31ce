"""Command-line interface to run a corpus operator on its input table and write the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wattledger.llm import jobs
from wattledger.session import build_session

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__
}
# Additional directory parameters that only some jobs accept.
_DIR_OPTIONS = ("model_dir", "list_dir", "index_dir", "tokenizer_dir", "token_dir")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m wattledger.llm",
        description=__doc__,
        epilog="\n".join(f"{name:28}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument("--data-dir", required=True, help="folder of the corpus tables")
    parser.add_argument("--save-to", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    for name in _DIR_OPTIONS:
        supported_jobs = (
            job for job in JOBS if name in inspect.signature(JOBS[job]).parameters
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", help=f"for {', '.join(supported_jobs)}"
        )
    options = parser.parse_args(argv)
    dir_kwargs = {
        name: path for name in _DIR_OPTIONS if (path := getattr(options, name))
    }
    if not dir_kwargs.keys() <= inspect.signature(JOBS[options.job]).parameters.keys():
        parser.error(f"{options.job} does not take these folders")
    result_df = JOBS[options.job](
        build_session(options.master), options.data_dir, **dir_kwargs
    )
    result_df.write.parquet(options.save_to)


if __name__ == "__main__":
    main()
