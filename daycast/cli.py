"""Command-line interface: ``daycast JOB INPUT_DIR [OUTPUT_DIR] [options]``.

Each function registered as a job in ``daycast.plans`` becomes a subcommand, and its keyword-only parameters
become that subcommand's options.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from daycast import plans
from daycast.models.boosting import Boosting
from daycast.models.classifier import Preparation
from daycast.session import build_session
from daycast.sources.outputs import Outputs

Jobs = Mapping[str, Callable[..., DataFrame]]

_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def jobs() -> Jobs:
    """Discover all registered jobs and return them keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__):
        importlib.import_module(f"{plans.__name__}.{module.name}")
    return dict(sorted(plans.JOBS.items()))


def _settings(defaults: Boosting | Preparation, text: str) -> Boosting | Preparation:
    """Apply overrides such as ``trees=50,depth=4`` to ``defaults``. A boolean with no value is set to true."""
    field_types = {field.name: field.type for field in fields(defaults)}
    overrides = {
        name: value
        for name, _, value in (item.partition("=") for item in text.split(","))
    }
    if not overrides.keys() <= field_types.keys():
        raise argparse.ArgumentTypeError(f"the settings are {', '.join(field_types)}")
    parsers = {**_PARSERS, bool: lambda value: value.lower() in ("", "true")}
    return replace(
        defaults,
        **{
            name: parsers[field_types[name]](value) for name, value in overrides.items()
        },
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a keyword parameter if its type can be parsed from a string."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    common_kwargs = {
        "default": argparse.SUPPRESS,
        "help": None if required else f"default: {parameter.default}",
    }
    element_type = next(iter(typing.get_args(annotation)), annotation)
    if isinstance(parameter.default, Boosting | Preparation):
        subparser.add_argument(
            flag,
            type=partial(_settings, parameter.default),
            metavar="NAME=VALUE,...",
            **common_kwargs,
        )
    elif annotation is bool:
        subparser.add_argument(flag, action="store_true", **common_kwargs)
    elif element_type in _PARSERS:
        nargs = {Sequence: "+", tuple: len(typing.get_args(annotation))}.get(
            typing.get_origin(annotation)
        )
        subparser.add_argument(
            flag,
            type=_PARSERS[element_type],
            nargs=nargs,
            required=required,
            **common_kwargs,
        )


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="daycast", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _, source_param, *other_params = inspect.signature(job).parameters.values()
        needs_output = any(p.name == "output_dir" for p in other_params)
        subparser.add_argument("source", metavar=source_param.name)
        subparser.add_argument("output_dir", nargs=None if needs_output else "?")
        for parameter in other_params:
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run a job and show the first rows of its result.

    If an output directory is given, write the result under the job's name unless the job writes it itself.
    """
    options = vars(build_parser(offered).parse_args(argv))
    name, source, output_dir = (
        options.pop(key) for key in ("job", "source", "output_dir")
    )
    spark = build_session(
        options.pop("master"), dict(item.split("=", 1) for item in options.pop("conf"))
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("daycast").setLevel(logging.INFO)

    job = (offered or jobs())[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, source, **options)
    if output_dir and not getattr(job, "stores_result", False):
        result = Outputs(spark, output_dir).write(name, result)
    result.show()
