"""Command-line interface: `load` runs the vessel load, `review` audits its target, and `run` runs one of the `jobs`."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics.review import audit_and_profile, newest_rows, read_stored_tables
from wakeline.load.job import run_job
from wakeline.load.runner import get_target
from wakeline.load.vessels import vessel_feed
from wakeline.session import build_session
from wakeline.settings import SettingsError

JOB_MODULES = (
    "loads",
    "extraction",
    "quality",
    "enrichment",
    "publishing",
    "exploration",
    "monitoring",
    "tracks",
    "fleet",
    "streams",
    "learning",
)
ARGUMENT_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `wakeline.plans` modules, keyed by `module.function`."""
    modules = {
        name: importlib.import_module(f"wakeline.plans.{name}") for name in JOB_MODULES
    }
    return {
        f"{prefix}.{name}": member
        for prefix, module in modules.items()
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        options.command(options)
    except (SettingsError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _load(options: argparse.Namespace) -> None:
    run_job(
        _get_or_create_session(),
        options.settings,
        options.source,
        options.log_level,
        options.full_refresh,
    )


def _run(options: argparse.Namespace) -> None:
    logging.getLogger("wakeline").setLevel(options.log_level)
    job = discover_jobs()[options.job]
    job_kwargs = _parse_job_arguments(job, options.keywords)
    _write_or_show(
        job(_get_or_create_session(), options.data_dir, **job_kwargs), options.output
    )


def _review(options: argparse.Namespace) -> None:
    target = get_target(_get_or_create_session(), options.target, vessel_feed())
    if not target.exists():
        raise FileNotFoundError(f"The location {target.location} holds no target")
    tables = read_stored_tables(target)
    _write_or_show(
        audit_and_profile(tables), options.output and f"{options.output}/profile"
    )
    _write_or_show(
        newest_rows(tables), options.output and f"{options.output}/newest_rows"
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _parse_job_arguments(job: Callable, raw_args: Sequence[tuple[str, str]]) -> dict:
    """Convert string arguments to the job's annotated types. Repeating a sequence argument appends to it."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, value in raw_args:
        if name not in parameters:
            raise SettingsError(
                f"The job takes no {name}; it takes {', '.join(parameters) or 'nothing'}"
            )
        param_type = parameters[name].annotation
        param_type = (
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        try:
            if get_origin(param_type) is Sequence:
                job_kwargs.setdefault(name, []).append(
                    ARGUMENT_CONVERTERS[get_args(param_type)[0]](value)
                )
            else:
                job_kwargs[name] = ARGUMENT_CONVERTERS[param_type](value)
        except ValueError as error:
            raise SettingsError(f"The argument {name} cannot be {value!r}") from error
    return job_kwargs


def _list_jobs(_: argparse.Namespace) -> None:
    jobs = discover_jobs().items()
    print(
        "\n".join(
            f"{name:<38}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
        )
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _keyword(assignment: str) -> tuple[str, str]:
    key, value = assignment.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    logging_parser = argparse.ArgumentParser(add_help=False)
    logging_parser.add_argument(
        "--log-level", default="INFO", choices=list(logging.getLevelNamesMapping())
    )
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", parents=[logging_parser], help="load new reports into the target"
    )
    load.add_argument("settings", help="a TOML, JSON or YAML settings file")
    load.add_argument(
        "--source", help="read from here instead of the source in the settings"
    )
    load.add_argument(
        "--full-refresh", action="store_true", help="replace the target's contents"
    )
    load.set_defaults(command=_load)

    review = subparsers.add_parser("review", help="audit, profile and preview a target")
    review.add_argument("target", help="the location that a load has written to")
    review.add_argument(
        "--output", help="a new folder for the results; without it, they are shown"
    )
    review.set_defaults(command=_review)

    run = subparsers.add_parser(
        "run", parents=[logging_parser], help="run a ready-made job on a data folder"
    )
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that `jobs` lists",
    )
    run.add_argument(
        "data_dir",
        help="the folder that holds the tables, or a target for jobs that read no others",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run.add_argument(
        "--with",
        dest="keywords",
        action="append",
        default=[],
        type=_keyword,
        metavar="NAME=VALUE",
        help="an argument of the job, such as k=3 or location=/reports/today; name a list once per element",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser
