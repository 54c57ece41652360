"""Run a job from the command line: ``python -m offerlake build_silver <data folder> --out-dir <folder>``."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from offerlake.config import load_rules
from offerlake.operators.learning.embeddings import MixedEncoders
from offerlake.operators.star import BrokenKeys
from offerlake.operators.volumes import RunHalted
from offerlake.plans import (
    bronze,
    cleaning,
    collecting,
    daily,
    gold,
    history,
    loading,
    profiling,
    publishing,
    recommending,
    reporting,
    resumes,
    serving,
    silver,
    snapshots,
    standardizing,
    vectors,
    warehouse,
)
from offerlake.session import build_session
from offerlake.sources.tables import MissingTable
from offerlake.streaming import bronze as streamed_bronze
from offerlake.streaming import offers as streamed_offers

JOB_MODULES = (
    daily,
    serving,
    reporting,
    collecting,
    snapshots,
    bronze,
    loading,
    silver,
    cleaning,
    standardizing,
    profiling,
    gold,
    history,
    warehouse,
    publishing,
    resumes,
    recommending,
    vectors,
    streamed_bronze,
    streamed_offers,
)


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def iso_instant(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


# Job parameters available as CLI options. Each job exposes only those in its signature.
OPTIONS = {
    "out_dir": {
        "help": "where to write; by default a new folder under spark.checkpoint.dir"
    },
    "rules": {
        "nargs": "+",
        "metavar": "YAML",
        "help": "rule files, later ones over earlier ones",
    },
    "run_date": {"type": iso_date, "help": "the UTC date to work on, as 2026-04-01"},
    "run_dates": {
        "type": iso_date,
        "nargs": "+",
        "help": "only the runs of these UTC dates",
    },
    "load_dates": {
        "type": iso_date,
        "nargs": "+",
        "help": "the dates to load the mart under",
    },
    "load_times": {
        "type": iso_instant,
        "nargs": "+",
        "help": "the times at which to load the files",
    },
    "run_at": {
        "type": iso_instant,
        "help": "the time to stamp rows with; by default now",
    },
    "proceed_with": {
        "type": iso_instant,
        "metavar": "RUN_AT",
        "help": "fail if this run is halted",
    },
    "board": {"help": "only this board"},
    "board_names": {"nargs": "+", "metavar": "BOARD", "help": "only these boards"},
    "json_lines": {
        "action": "store_true",
        "help": "also accept JSON files with one object per line",
    },
    "times": {"type": int, "help": "how often to publish; a repeat changes nothing"},
    "since": {"type": iso_date, "help": "the first folder date to read"},
    "until": {"type": iso_date, "help": "the last folder or landing date to read"},
    "lake": {"help": "the folder that holds bronze/raw"},
    "rebuild": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to rebuild the stored input first",
    },
    "url": {"help": "the JDBC address of the database"},
    "table_name": {"help": "the database table"},
    "steps": {
        "nargs": "+",
        "choices": ["append", "reload"],
        "help": "how to write, in order",
    },
    "files_per_batch": {"type": int, "help": "the most input files in one batch"},
    "seed": {"type": int, "help": "picks the starting points"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(function)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerlake", description="Job-market data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = re.sub(r":\w+:`~?(?:\w+\.)*|`", "", inspect.getdoc(job))
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there as Parquet instead of showing it",
        )
        for parameter in filter(
            OPTIONS.__contains__, inspect.signature(job).parameters
        ):
            command.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[parameter],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and show or save its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "rules" in options:
        try:
            options["rules"] = load_rules(*options["rules"])
        except (OSError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlake").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (
        AnalysisException,
        BrokenKeys,
        MissingTable,
        MixedEncoders,
        RunHalted,
    ) as error:
        parser.exit(1, f"{job.__name__} stopped: {error}\n")
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
