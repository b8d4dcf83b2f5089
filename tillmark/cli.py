"""Command-line interface: one subcommand per plan or stream, with its parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tillmark import plans, streaming
from tillmark.plans.marts import StageFailed
from tillmark.session import build_session
from tillmark.sources import files
from tillmark.sources.tables import write_csv, write_parquet
from tillmark.workspace import disposable_intermediates

_log = logging.getLogger(__name__)

_INPUT_FOLDERS = {
    "data_dir": "folder of the input tables",
    "marts_dir": "folder of the stored marts",
    "model_dir": "folder of the stored model versions",
}
_OPTION_HELP = {
    "output_dir": "where to store tables; without it, a new folder under spark.checkpoint.dir",
    "marts_dir": "where the ETL stored the marts; without it, the mart is built first",
    "input_format": "parquet or csv; without it, whichever is there",
    "output_format": "parquet or csv",
    "as_of": "the day to take as today, as YYYY-MM-DD; without it, the real one",
    "year": "the year to report on",
    "cutoffs": "days, as YYYY-MM-DD, on which a new load starts",
    "prune": "remove the copies of table parts that this run has written and replaced",
    "periods": "the number of days to forecast",
    "seasonality_mode": "multiplicative or additive",
    "contamination": "the share to flag as abnormal",
    "files_per_batch": "the most files to take into one batch",
    "every": 'keep running at this interval, such as "1 minute"',
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions that take a session and input path and return a DataFrame."""
    commands = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            commands |= {
                name: function for name, function in functions if _is_plan(function)
            }
    return dict(sorted(commands.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each plan's docstring as its help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--save", metavar="PATH", help="new .csv or .parquet table for the result"
    )
    common_parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="rows to print otherwise"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(
        "tillmark", description="Retail analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, plan in discover_commands().items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        subparser.set_defaults(plan=plan)
        input_param = list(inspect.signature(plan).parameters)[1]
        subparser.add_argument(
            "data_dir", metavar=input_param, help=_INPUT_FOLDERS[input_param]
        )
        for parameter in _get_plan_options(plan):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_kwargs(parameter)
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the parsed command, write or print its result, and return the exit status."""
    options = {
        option.name: getattr(args, option.name)
        for option in _get_plan_options(args.plan)
    }
    output_path = args.save
    try:
        if output_path and files.exists(spark, output_path):
            raise FileExistsError(f"{output_path} already exists")
        with disposable_intermediates(spark):
            result_df = args.plan(spark, args.data_dir, **options)
            if output_path is None:
                result_df.show(args.show, truncate=40)
            elif output_path.endswith(".csv"):
                write_csv(result_df, output_path)
            else:
                write_parquet(result_df, output_path)
    except (ValueError, FileExistsError, FileNotFoundError, StageFailed) as error:
        _log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(args.master, spark_conf) as spark:
        return run(spark, args)


def _is_plan(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2]
        in [["spark", name] for name in _INPUT_FOLDERS]
        and signature.return_annotation is DataFrame
    )


def _get_plan_options(plan: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _argparse_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    accepted_types = (parameter.annotation, *get_args(parameter.annotation))
    return {
        "type": next(
            (arg_type for arg_type in (int, float) if arg_type in accepted_types), str
        ),
        "nargs": "*" if get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "help": f"{_OPTION_HELP.get(parameter.name, '')} (default: %(default)s)",
    }
