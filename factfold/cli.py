"""Command-line interface: ``python -m factfold JOB DATA_DIR``. ``--help`` lists jobs and loads."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from factfold import plans, streaming
from factfold.plans.actors.dimension import update_actor_history
from factfold.plans.games.box_scores import load_box_scores
from factfold.plans.matches.facts import compact_match_tables
from factfold.plans.matches.intake import take_in_csv_folder
from factfold.plans.web.daily_run import load_web_day
from factfold.session import build_session

# Incremental jobs for a scheduler. They operate on persisted tables and a single input batch
# rather than a directory of all inputs.
LOAD_JOBS = (
    update_actor_history,
    load_box_scores,
    load_web_day,
    take_in_csv_folder,
    compact_match_tables,
)

_JOB_PARAMETERS = ["spark", "data_dir"]
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}
_OPTION_HELP = {
    "data_dir": "folder with one <table>.parquet per input table",
    "location": "folder of the stored tables; without it, they last only for the run",
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public ``(spark, data_dir)`` functions in the job packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == _JOB_PARAMETERS
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("factfold", description="Run a modelling job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (
        find_jobs() | {load.__name__: load for load in LOAD_JOBS}
    ).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as an option if it has a default, otherwise as a positional argument."""
    name = parameter.name
    annotation = parameter.annotation
    kwargs = {
        "type": _OPTION_TYPES.get(annotation, str),
        "choices": get_args(annotation) if get_origin(annotation) is Literal else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(name, help=_OPTION_HELP.get(name), **kwargs)
    else:
        flag = f"--{name.replace('_', '-')}"
        help_text = _OPTION_HELP.get(name, "default: %(default)s")
        parser.add_argument(flag, default=parameter.default, help=help_text, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job, passing options as keyword arguments."""
    options = vars(_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factfold").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
