"""Command-line interface: ``python -m stocktide JOB DATA_DIR [options]``.

Each public function in a ``jobs`` module becomes a subcommand, with its keyword-only parameters
exposed as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from stocktide.quality.verdict import QualityError
from stocktide.session import build_session, tune_shuffle_partitions

log = logging.getLogger(__name__)

_PACKAGES = (
    "layers",
    "plans",
    "quality",
    "reports",
    "stock",
    "forecasting",
    "streaming",
    "maintenance",
    "monitoring",
)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    packages: Sequence[str] = _PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"stocktide.{package}.jobs") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(packages: Sequence[str] = _PACKAGES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="stocktide", description="Run a data job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--output", help="new folder for the result; by default it is shown"
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = _PACKAGES) -> int:
    """Run a job and return the exit code: 0 on success, 1 if a quality gate fails."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stocktide").setLevel(logging.INFO)
    spark = build_session()
    tune_shuffle_partitions(spark, options["data_dir"])
    try:
        result = job(spark, **options)
    except QualityError as exc:
        log.error("%s", exc)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
    return 0


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(parameter.annotation) is tuple:
        options["nargs"] = "+"
    # For both ``X | None`` and ``tuple[X, ...]``, the first type argument is the value type.
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    return options | {"type": _PARSERS.get(value_type, value_type)}
