"""Command-line interface: ``predict`` scores the given input files, and each built-in job has its own subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from staywatch.defaults import REPORTING_DATE
from staywatch.models.prediction import predict_churn
from staywatch.plans import (
    classifiers,
    encoding,
    features,
    preparation,
    reports,
    scoring,
    streams,
    training,
)
from staywatch.session import build_session
from staywatch.sources.model_store import load_model

Job = Callable[..., DataFrame]

# Parsers for option values, keyed by type. Callables are specified as ``module:function``.
_ARGUMENT_PARSERS = {date: date.fromisoformat, Callable: pkgutil.resolve_name}


def predict(
    spark: SparkSession,
    lines: str,
    clients: str,
    model: str,
    ids: Sequence[int] = (),
    requests: str | None = None,
    output: str | None = None,
    quarantine: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score client IDs or a request file with a saved model. The CSV is written only if --output is given."""
    return predict_churn(
        spark,
        lines,
        clients,
        load_model(spark, model),
        client_ids=ids or None,
        requests_path=requests,
        output=output,
        quarantine=quarantine,
        as_of=as_of,
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` whose signature starts with ``(spark, data_dir)``, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def get_builtin_jobs() -> dict[str, Job]:
    """Return the jobs defined in the ``plans`` modules, keyed by name."""
    return discover_jobs(
        preparation,
        features,
        encoding,
        reports,
        scoring,
        training,
        classifiers,
        streams,
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="staywatch", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or {"predict": predict, **get_builtin_jobs()}).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--result",
            help="write the job's rows to this new Parquet folder instead of showing some",
        )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
        return
    value_type = next(iter(get_args(type_hint)), type_hint)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        nargs = "*" if get_origin(type_hint) is Sequence else None
        kwargs = {"type": _ARGUMENT_PARSERS.get(value_type, value_type), "nargs": nargs}
    flag = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staywatch").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path is None:
        result_df.show()
    else:
        result_df.write.parquet(result_path)
