"""Command-line interface to list jobs, run a job, or stream files from a directory."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from wattledger.jobs import JOBS, STREAMS
from wattledger.run import Run, log
from wattledger.session import build_session
from wattledger.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:26}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    result_df = JOBS[options.job](spark, options.data_dir, _load_settings(options))
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show(truncate=60)


def _follow(options: argparse.Namespace) -> None:
    settings = _load_settings(options)
    if not settings.output_dir:
        raise SystemExit(
            "A stream needs --output-dir, where it remembers how far it has come"
        )
    run = Run(build_session(options.master), options.data_dir, settings)
    STREAMS[options.stream](run).start(options.inbox, options.every).awaitTermination()


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = Settings.from_toml(options.settings) if options.settings else Settings()
    overrides = {"output_dir": options.output_dir, "run_at": options.run_at}
    return replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", required=True, help="folder of the landed tables"
    )
    common_parser.add_argument("--output-dir", help="folder of the stored tables")
    common_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="ISO time that identifies the run; give it again to resume a stopped run",
    )
    common_parser.add_argument(
        "--settings", help="TOML file that overrides default settings"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--save-to", help="new folder for the result; by default its start is shown"
    )
    run_parser.set_defaults(command=_run_job)

    follow_parser = subparsers.add_parser(
        "follow", parents=[common_parser], help="stream newly landed files"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder that the Parquet files land in"
    )
    follow_parser.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and end"
    )
    follow_parser.set_defaults(command=_follow)
    return parser
