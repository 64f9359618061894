"""Run taxi trip jobs on Spark."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from tripflow.catalog import Job, discover_entry_points, discover_queries
from tripflow.session import build_session, derive_session
from tripflow.sources.sinks import EXPLAIN_SETTING

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"tripflow {args.name}", args.master, dict(args.conf))
    if args.explain:
        spark = derive_session(spark, {EXPLAIN_SETTING: "true"})
    result_df = args.job(
        spark, **{name: getattr(args, name) for name in _get_job_parameters(args.job)}
    )
    if args.explain:
        result_df.explain("formatted")
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    result_df.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    command_parsers = parser.add_subparsers(dest="command", required=True)
    for command, help_text, jobs in [
        (
            "run",
            "run a job on the given source and output paths",
            discover_entry_points(),
        ),
        ("query", "run a query on the tables of a data folder", discover_queries()),
    ]:
        job_parsers = command_parsers.add_parser(
            command, help=help_text, description=help_text
        ).add_subparsers(dest="name", metavar="NAME", required=True)
        for name, job in sorted(jobs.items()):
            description = inspect.getdoc(job).replace("``", "")
            _add_options(
                job_parsers.add_parser(
                    name, help=description.splitlines()[0], description=description
                ),
                job,
            )
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    for name, parameter in _get_job_parameters(job).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", **_build_argument_kwargs(parameter)
        )
    general_group = parser.add_argument_group("general options")
    general_group.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    general_group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    general_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (default: 20)"
    )
    general_group.add_argument(
        "--explain",
        action="store_true",
        help="print the plan of each output and of the result",
    )
    general_group.add_argument(
        "--save",
        metavar="PATH",
        help="also write the whole result to a new Parquet folder",
    )


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    elif get_origin(annotation) is Sequence:
        kwargs = {"nargs": "+"}
    elif get_origin(annotation) is Mapping:
        kwargs = {
            "nargs": "+",
            "type": _parse_key_value,
            "metavar": "KEY=VALUE",
            "action": _StoreMapping,
        }
    else:
        kwargs = {"type": _PARSERS[next(iter(get_args(annotation)), annotation)]}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    show_default = parameter.default and not isinstance(parameter.default, Mapping)
    return kwargs | {
        "default": parameter.default,
        "help": "default: %(default)s" if show_default else None,
    }


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
