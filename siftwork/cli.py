"""Command-line interface: `python -m siftwork <job> --data-dir ...`. Each job parameter is exposed as an option."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from siftwork import streaming
from siftwork.plans import (
    citations,
    comments,
    leads,
    machines,
    news,
    shop,
    texts,
    timeline,
    visits,
)
from siftwork.session import build_session

JOB_MODULES = (
    comments,
    visits,
    shop,
    citations,
    news,
    leads,
    machines,
    texts,
    timeline,
    streaming,
)
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
}

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> JobRegistry:
    """Return all jobs keyed by name. A job takes a SparkSession plus its own parameters and returns a DataFrame."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siftwork", description="Run one job and show or store its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is inspect.Parameter.empty
            job_parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {parameter.default}"
                ),
            )
        job_parser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    offered = offered or discover_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job = offered[options.pop("job")]
    output_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("siftwork").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=60)
