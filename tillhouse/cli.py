"""Command-line interface for running a job by name."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.config import MODES, REGIONS, load_config
from tillhouse.errors import ConfigError, TillhouseError
from tillhouse.plans import (
    audits,
    customers,
    feeds,
    increments,
    models,
    nightly,
    regions,
    steps,
    trading,
    value,
)
from tillhouse.session import build_session
from tillhouse.streaming import core, store_sales, trips

_BATCH_MODULES = (
    nightly,
    increments,
    regions,
    steps,
    feeds,
    audits,
    customers,
    trading,
    value,
    models,
)
_STREAMING_MODULES = (core, store_sales, trips)

# CLI options that override the run config, followed by job-specific options.
_SETTINGS = ("region", "mode", "run_date", "output_root")
_JOB_OPTIONS = ("write", "retrain", "until", "stop_after", "every")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        _run(args)
    except TillhouseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(args: argparse.Namespace) -> None:
    provided_args = {name: arg for name, arg in vars(args).items() if arg is not None}
    config = load_config(
        args.config, **{name: provided_args.get(name) for name in _SETTINGS}
    )
    job = discover_jobs()[args.job]
    options = {
        name: provided_args[name] for name in provided_args.keys() & _JOB_OPTIONS
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise ConfigError(f"{args.job} has no option {', '.join(sorted(unknown))}")
    if not config.output_root and options.get("write", True):
        raise ConfigError(
            "name the folder of the stored tables with --output-root or in --config"
        )

    result_df = job(build_session(args.master), args.data_dir, config, **options)
    if args.export:
        result_df.write.parquet(args.export, mode="errorifexists")
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Run a job of the loyalty warehouse and show the first rows of its result.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=discover_jobs(), metavar="job", help="one of the jobs below")
    add("data_dir", help="the folder of the input tables")
    add(
        "--config",
        action="append",
        default=[],
        metavar="FILE",
        help="TOML settings; may repeat",
    )
    add("--region", choices=REGIONS)
    add("--mode", choices=MODES)
    add("--run-date", type=_parse_date, metavar="DATE", help="yyyy-mm-dd or 'today'")
    add("--output-root", metavar="FOLDER", help="where the stored tables live")
    add(
        "--export",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )
    add("--master", help="the Spark master, unless spark-submit names it")

    add = parser.add_argument_group("options of some jobs").add_argument
    add(
        "--dry-run",
        dest="write",
        action="store_false",
        default=None,
        help="store no table",
    )
    add(
        "--no-retrain",
        dest="retrain",
        action="store_false",
        default=None,
        help="only score",
    )
    add(
        "--until",
        type=_parse_date,
        metavar="DATE",
        help="the run date to bring a table forward to",
    )
    add("--stop-after", metavar="JOB", help="end the nightly run after this job")
    add(
        "--every", metavar="INTERVAL", help="keep a stream running, such as '5 minutes'"
    )
    return parser


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
